WITH deliveries AS (
    SELECT product_id, day, expiry, sum(qty) AS qty FROM staged_products
    WHERE flow = 'SSAL' AND length(lot) > 2 AND qty > 0 AND product_id IS NOT NULL AND day IS NOT NULL
        AND expiry IS NOT NULL
    GROUP BY ALL)
SELECT product_id, date_trunc('month', day)::DATE AS month, sum(qty)::DECIMAL(18,3) AS delivered_qty,
    (sum(qty) FILTER (skipped > 0))::DECIMAL(18,3) AS out_of_turn_qty, max(skipped)::INT AS most_days_skipped
FROM (
    SELECT *, expiry - (SELECT min(l.expiry) FROM deliveries l WHERE l.product_id = d.product_id AND l.day > d.day)
        AS skipped
    FROM deliveries d)
GROUP BY ALL HAVING max(skipped) > 0
