SELECT table_name, rows_before, rows_after FROM purged_tables WHERE NOT keep_sales
