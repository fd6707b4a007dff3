SELECT xref_id, source_system, source_table, source_key, target_table, 'V' AS hold_flag, log_table, target_id
FROM xref_rows x
WHERE target_table = 'LOT' AND x.hold_flag IS DISTINCT FROM 'V'
    AND target_id IN (SELECT linked_lot_id FROM lot_outcomes WHERE good)
