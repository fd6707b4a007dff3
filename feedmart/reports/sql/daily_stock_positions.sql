SELECT product_id, day AS as_at_date, sum(if(m.qty > 0, m.qty, 0))::DECIMAL(18,3) AS qty_in,
    sum(if(m.qty < 0, -m.qty, 0))::DECIMAL(18,3) AS qty_out, balance AS qty
FROM true_balances LEFT JOIN movements m USING (product_id, day), file_span
WHERE day BETWEEN first_date AND report_date
GROUP BY product_id, day, balance
