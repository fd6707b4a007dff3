SELECT s.product_id, date_trunc('month', day)::DATE AS month, count(*) AS lines,
    count(*) - count(unit_price) AS unpriced_lines, count(*) FILTER (list_price_purchase <> unit_price)
        AS differing_lines,
    coalesce(sum(qty::DECIMAL(19,3) * (list_price_purchase - unit_price)), 0)::DECIMAL(38,7) AS variance
FROM (
    SELECT * FROM staged_products
    WHERE flow = 'CSAL' AND day IS NOT NULL AND product_id IS NOT NULL AND local_value IS NOT NULL) s
ASOF LEFT JOIN (SELECT * FROM item_price WHERE price_type = 'CIF' AND unit_price IS NOT NULL) p
    ON p.product_id = s.product_id AND s.day >= p.effective_date
GROUP BY ALL
