SELECT kind, raw_value, count(*) AS lines, coalesce(sum(qty), 0)::DECIMAL(18,3) AS qty,
    coalesce(sum(local_value), 0) AS local_value
FROM (
    SELECT 'area' AS kind, subgeoreg_1 AS raw_value, qty, local_value FROM sales WHERE own_area_id IS NULL
    UNION ALL SELECT 'currency', currency, qty, local_value FROM sales WHERE own_currency_id IS NULL
    UNION ALL SELECT 'org_type', customer_key, qty, local_value FROM sales WHERE NOT has_org)
GROUP BY ALL
