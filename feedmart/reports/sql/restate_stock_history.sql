SELECT product_id, day AS as_at_date, day_qty, balance AS restated_qty, loaded_qty,
    (balance - loaded_qty)::DECIMAL(18,3) AS correction
FROM true_balances JOIN (
    SELECT product_id, day, sum(qty)::DECIMAL(18,3) AS day_qty, arg_max(balance, position) AS loaded_qty
    FROM movement_balances WHERE NOT purged GROUP BY ALL) USING (product_id, day)
