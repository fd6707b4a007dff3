SELECT table_name, row_id, source_system, state FROM purge_verdicts WHERE NOT deleted
