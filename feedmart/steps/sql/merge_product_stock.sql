SELECT stored_stock_id AS product_stock_id, facility_id, product_id, as_at_date, qty, status, location
FROM loaded_snapshots WHERE written AND NOT purged
