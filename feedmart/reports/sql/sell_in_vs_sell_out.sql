SELECT *, (sell_in_qty - sell_out_qty)::DECIMAL(18,3) AS gap_qty,
    (sum(sell_in_qty - sell_out_qty) OVER (PARTITION BY product_id ORDER BY month))::DECIMAL(18,3) AS cumulative_gap_qty
FROM (
    SELECT product_id, date_trunc('month', day)::DATE AS month,
        coalesce(sum(qty) FILTER (flow = 'CSAL'), 0)::DECIMAL(18,3) AS sell_in_qty,
        coalesce(sum(local_value) FILTER (flow = 'CSAL'), 0) AS sell_in_value,
        coalesce(sum(qty) FILTER (flow = 'SSAL'), 0)::DECIMAL(18,3) AS sell_out_qty,
        coalesce(sum(local_value) FILTER (flow = 'SSAL'), 0) AS sell_out_value
    FROM staged_products WHERE flow <> 'CSTK' AND day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
