WITH heirs AS (
    SELECT org_id, first(org_id) OVER (PARTITION BY cluster_id ORDER BY o.org_id IS NULL, org_id) AS survivor_id
    FROM org_clusters LEFT JOIN org o USING (org_id)),
rebooked AS (
    SELECT f.* REPLACE (
            coalesce(survivor_id, f.org_id) AS org_id,
            CASE WHEN survivor_id IS NULL THEN f.org_type WHEN o.org_id IS NULL THEN 'IP' ELSE o.org_type END
                AS org_type),
        f.org_id <> survivor_id AS moved
    FROM sales_facts f LEFT JOIN heirs h ON h.org_id = f.org_id LEFT JOIN org_rows o ON o.org_id = survivor_id)
SELECT period_id, area_id, org_id, currency_id, product_group_id, org_type,
    if(bool_and(qty IS NOT NULL), sum(qty), NULL)::DECIMAL(18,3) AS qty,
    if(bool_and(local_value IS NOT NULL), sum(local_value), NULL) AS local_value,
    if(bool_and(euro_value IS NOT NULL), sum(euro_value), NULL) AS euro_value,
    count(*) AS source_rows, count(*) FILTER (moved) AS moved_rows
FROM rebooked GROUP BY period_id, area_id, org_id, currency_id, product_group_id, org_type
