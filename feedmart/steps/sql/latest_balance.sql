SELECT DISTINCT product_id, opening_date, coalesce(opening_qty, 0) AS opening_qty
FROM item_products LEFT JOIN openings USING (product_id) WHERE product_id IS NOT NULL
