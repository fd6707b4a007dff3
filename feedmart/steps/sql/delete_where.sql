SELECT table_name, row_id FROM purge_verdicts WHERE deleted
