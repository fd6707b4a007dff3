WITH days AS (
    SELECT product_group_id, day, month, coalesce(sum(qty), 0)::DECIMAL(18,3) AS qty FROM sales GROUP BY ALL)
SELECT d.product_group_id, d.day AS sales_date, d.qty,
    (sum(e.qty) FILTER (d.day - e.day < 7))::DECIMAL(18,3) AS qty_7d,
    (sum(e.qty) FILTER (d.day - e.day < 28))::DECIMAL(18,3) AS qty_28d,
    (sum(e.qty) FILTER (e.month = d.month))::DECIMAL(18,3) AS qty_month_to_date
FROM days d JOIN days e ON e.product_group_id = d.product_group_id AND e.day <= d.day
GROUP BY ALL
