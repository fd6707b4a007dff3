WITH RECURSIVE file_days AS (
    SELECT product_id, dense_rank() OVER (PARTITION BY product_id ORDER BY file_date) AS run, day,
        sum(qty) AS day_qty, arg_max(qty, position) AS last_qty
    FROM movements GROUP BY product_id, file_date, day),
-- The date and quantity of each product's latest snapshot as each of its files begins.
states(product_id, run, since, base) AS (
    SELECT DISTINCT product_id, 1, coalesce(opening_date, DATE '0001-01-01'), coalesce(opening_qty, 0)::DECIMAL(38,3)
    FROM file_days LEFT JOIN openings USING (product_id)
    UNION ALL
    SELECT product_id, run + 1, greatest(since, max(day)), base + sum(if(day >= since, day_qty, 0))
    FROM states JOIN file_days USING (product_id, run) GROUP BY product_id, run, since, base),
written AS (
    SELECT 9999::BIGINT AS facility_id, product_id, day AS as_at_date, arg_max(balance, run)::DECIMAL(18,3) AS balance
    FROM (
        SELECT product_id, day, run, base + if(day < since, last_qty,
            sum(if(day >= since, day_qty, 0)) OVER (PARTITION BY product_id, run ORDER BY day)) AS balance
        FROM states JOIN file_days USING (product_id, run))
    GROUP BY ALL)
SELECT facility_id, product_id, as_at_date, product_stock_id AS stored_stock_id, coalesce(balance, qty) AS qty,
    if(product_stock_id IS NULL, 'A', status) AS status, if(product_stock_id IS NULL, 'Unknown', location) AS location,
    if(product_stock_id IS NULL, 'FEED', source_system) AS source_system
FROM stored_snapshots FULL JOIN written USING (facility_id, product_id, as_at_date)
