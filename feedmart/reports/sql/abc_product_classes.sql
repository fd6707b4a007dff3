SELECT product_id, position, local_value, reached::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_share,
    CASE WHEN local_value <= 0 THEN 'C' WHEN reached - local_value < 0.8 * whole THEN 'A'
        WHEN reached - local_value < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER by_value AS position, sum(greatest(local_value, 0)) OVER by_value AS reached,
        sum(greatest(local_value, 0)) OVER () AS whole
    FROM (
        SELECT product_id, coalesce(sum(local_value), 0) AS local_value FROM staged_products
        WHERE flow = 'SSAL' AND product_id IS NOT NULL GROUP BY ALL)
    WINDOW by_value AS (ORDER BY local_value DESC, product_id))
