SELECT b.product_id, b.day AS month_end, balance AS qty, unit_price, effective_date AS price_date, currency_id,
    (balance::DECIMAL(19,3) * unit_price)::DECIMAL(38,7) AS stock_value
FROM (
    SELECT * FROM true_balances, file_span
    WHERE day BETWEEN first_date AND report_date AND day = last_day(day) AND balance <> 0) b
ASOF LEFT JOIN (SELECT * FROM price_histories WHERE NOT by_file AND price_type = 'CIF' AND unit_price IS NOT NULL) p
    ON p.product_id = b.product_id AND b.day >= p.effective_date
