SELECT source_system, target_table, source_key, xref_id, target_id, hold_flag FROM key_links
