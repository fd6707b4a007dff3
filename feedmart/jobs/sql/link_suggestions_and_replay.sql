WITH held AS (
    SELECT source_key AS customer_key FROM stored_holds WHERE target_table = 'ORG'
    UNION SELECT customer_key FROM street_lines WHERE period_id IS NOT NULL AND NOT has_customer),
linked AS (
    SELECT customer_key, min(suggested_org_id) AS org_id
    FROM held JOIN directory_suggestions ON directory_key = lpad(customer_key, 8, '0')
    WHERE NOT EXISTS (SELECT 1 FROM customer_links WHERE source_key = customer_key)
    GROUP BY ALL HAVING count(DISTINCT suggested_org_id) = 1)
SELECT customer_key, org_id, count(*) FILTER (released) AS released_lines, count(*) FILTER (NOT released)
    AS pending_lines,
    if(bool_or(released AND qty IS NULL), NULL, coalesce(sum(qty) FILTER (released), 0))::DECIMAL(18,3) AS qty,
    if(bool_or(released AND local_value IS NULL), NULL, coalesce(sum(local_value) FILTER (released), 0)) AS local_value
FROM linked
LEFT JOIN (SELECT customer_key, qty, local_value, period_id IS NOT NULL AND has_group AS released FROM street_lines)
    USING (customer_key)
GROUP BY customer_key, org_id
