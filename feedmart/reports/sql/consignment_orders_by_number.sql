SELECT order_number, min(day) AS order_date, first(customer_number_1 ORDER BY src_seq) AS customer_number,
    count(*) AS lines, count(*) FILTER (complete) AS complete_lines, count(DISTINCT product_id) FILTER (complete)
        AS products,
    coalesce(sum(qty) FILTER (complete), 0)::DECIMAL(18,3) AS qty,
    if(bool_or(complete AND local_value IS NULL), NULL, coalesce(sum(local_value) FILTER (complete), 0)) AS local_value
FROM (SELECT *, product_id IS NOT NULL AND qty IS NOT NULL AS complete FROM staged_products)
WHERE flow = 'CSAL' AND order_number IS NOT NULL
GROUP BY order_number
