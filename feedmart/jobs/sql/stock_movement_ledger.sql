SELECT 'product' AS level, src_seq, product_id, NULL::VARCHAR AS lot_code, day AS movement_date, qty,
    local_value AS amount, document_type AS movement_type, reason_code2 AS reason_code
FROM movements
UNION ALL
SELECT 'lot', src_seq, NULL, lot_code, as_at_date, qty, amount, document_type, reason_code2 FROM loaded_lot_nets
