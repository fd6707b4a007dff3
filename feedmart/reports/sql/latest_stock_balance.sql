SELECT facility_id, product_id, product_stock_id, as_at_date, qty FROM product_stock
QUALIFY as_at_date = max(as_at_date) OVER (PARTITION BY facility_id, product_id)
