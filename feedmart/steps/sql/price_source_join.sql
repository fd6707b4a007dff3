SELECT src_seq, product_id, day, currency_id, list_price_purchase FROM price_quotes
