SELECT stored_price_id AS price_id, product_id, effective_date, unit_price, status, currency_id
FROM price_histories WHERE NOT by_file
EXCEPT SELECT price_id, product_id, effective_date, unit_price, status, currency_id FROM stored_prices
