SELECT 'FEED' AS source_system, 'FEED' AS source_table, source_key, target_table, 'H' AS hold_flag, log_table
FROM hold_requests WHERE is_new
