SELECT product_id, as_at_date, stored_stock_id AS stored_id FROM loaded_snapshots WHERE written AND NOT purged
