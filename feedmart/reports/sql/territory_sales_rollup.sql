SELECT CASE grouping(month, area_id, product_group_id) WHEN 0 THEN 'group' WHEN 1 THEN 'area' WHEN 3 THEN 'month'
        ELSE 'total' END AS level,
    month, area_id, product_group_id, count(*) AS lines, count(DISTINCT org_id) AS orgs,
    coalesce(sum(qty), 0)::DECIMAL(18,3) AS qty, coalesce(sum(local_value), 0) AS local_value,
    count(*) - count(local_value) AS unvalued_lines
FROM sales GROUP BY ROLLUP (month, area_id, product_group_id) HAVING count(*) > 0
