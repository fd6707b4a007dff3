SELECT 'FEED' AS source_system, 'FEED' AS source_table, lot_code AS source_key, 'LOT' AS target_table,
    'V' AS hold_flag, NULL::VARCHAR AS log_table
FROM lot_outcomes WHERE outcome = 'new'
