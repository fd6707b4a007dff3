SELECT product_id, day, currency_id, list_price_purchase, src_seq FROM price_points WHERE file_date IS NULL
