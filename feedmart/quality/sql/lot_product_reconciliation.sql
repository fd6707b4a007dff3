SELECT product_id, movement_date, sum(by_product)::DECIMAL(18,3) AS product_qty, sum(by_lot)::DECIMAL(18,3) AS lot_qty,
    sum(by_product - by_lot)::DECIMAL(18,3) AS difference
FROM (
    SELECT product_id, day AS movement_date, qty AS by_product, 0 AS by_lot FROM movements
    UNION ALL
    SELECT if(good, product_id, NULL), as_at_date, 0, n.qty FROM loaded_lot_nets n JOIN lot_outcomes USING (lot_code))
GROUP BY ALL HAVING difference <> 0
