SELECT product_id, day, currency_id, list_price_purchase, src_seq FROM kept_prices WHERE NOT by_file
