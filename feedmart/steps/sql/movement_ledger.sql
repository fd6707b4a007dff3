SELECT 'product' AS level, day AS movement_date, m.qty, local_value AS amount, document_type AS movement_type,
    reason_code2 AS reason_code, src_seq, s.qty AS product_stock_qty, NULL::DECIMAL(18,3) AS lot_stock_qty
FROM movements m JOIN loaded_snapshots s ON s.product_id = m.product_id AND s.as_at_date = m.day
WHERE NOT purged AND facility_id = 9999
UNION ALL
SELECT 'lot', as_at_date, qty, amount, document_type, reason_code2, src_seq, NULL, qty FROM loaded_lot_nets
