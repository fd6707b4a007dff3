SELECT month, area_id, (row_number() OVER (area ORDER BY local_value DESC, org_id))::INT AS position, org_id,
    business_name, local_value,
    if(sum(local_value) OVER area > 0, local_value::DOUBLE / (sum(local_value) OVER area)::DOUBLE, NULL) AS share
FROM (SELECT month, area_id, org_id, coalesce(sum(local_value), 0) AS local_value FROM sales GROUP BY ALL)
LEFT JOIN org_rows USING (org_id)
WHERE org_id IS NOT NULL
WINDOW area AS (PARTITION BY month, area_id)
QUALIFY position <= 5
