SELECT * EXCLUDE (by_file) FROM price_histories WHERE NOT by_file
