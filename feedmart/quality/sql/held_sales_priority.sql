SELECT *, EXISTS (SELECT 1 FROM stored_holds WHERE target_table = 'ORG' AND source_key = customer_key) AS has_hold,
    row_number() OVER (ORDER BY local_value DESC, customer_key::BIGINT) AS priority
FROM (
    SELECT customer_key, count(*) AS lines, count(*) FILTER (has_group) AS releasable_lines,
        coalesce(sum(qty), 0)::DECIMAL(18,3) AS qty, coalesce(sum(local_value), 0) AS local_value,
        min(day) AS first_day, max(day) AS last_day
    FROM street_lines WHERE period_id IS NOT NULL AND customer_key IS NOT NULL AND NOT has_customer GROUP BY ALL)
