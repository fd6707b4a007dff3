SELECT product_id,
    CASE active_prices WHEN 0 THEN 'none_active' WHEN 1 THEN 'outdated' ELSE 'several_active' END AS problem,
    active_prices, latest_date, latest_active_date
FROM (
    SELECT product_id, count(*) FILTER (status = 'A') AS active_prices, max(effective_date) AS latest_date,
        max(effective_date) FILTER (status = 'A') AS latest_active_date
    FROM item_price WHERE product_id IS NOT NULL AND effective_date IS NOT NULL GROUP BY ALL)
WHERE active_prices <> 1 OR latest_active_date <> latest_date
