SELECT *, returned_qty::DOUBLE / nullif(sold_qty, 0)::DOUBLE AS return_rate, (
    SELECT reason_code FROM sales s
    WHERE s.product_group_id = t.product_group_id AND s.month = t.month AND qty < 0 AND reason_code IS NOT NULL
    GROUP BY reason_code ORDER BY sum(qty), reason_code LIMIT 1) AS top_reason
FROM (
    SELECT product_group_id, month, sum(if(qty > 0, qty, 0))::DECIMAL(18,3) AS sold_qty,
        sum(if(qty < 0, -qty, 0))::DECIMAL(18,3) AS returned_qty
    FROM sales WHERE product_group_id IS NOT NULL AND qty <> 0 GROUP BY ALL) t
