SELECT * EXCLUDE (first_file, last_file) FROM sales_facts
