SELECT * EXCLUDE (by_file) FROM price_histories WHERE by_file
