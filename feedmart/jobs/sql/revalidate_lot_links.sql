SELECT xref_id, hold_flag AS old_flag,
    if(target_table = 'LOT' AND target_id IN (SELECT linked_lot_id FROM lot_outcomes WHERE good), 'V', hold_flag)
        AS hold_flag
FROM xref_rows
