SELECT 'lot' AS ordered_pass, src_seq, lot AS sort_key, NULL::DATE AS day, NULL::BIGINT AS nordic_item_number,
    row_number() OVER (PARTITION BY lot ORDER BY src_seq) AS position
FROM data_lines WHERE length(lot) > 1
UNION ALL SELECT 'lot_stock', src_seq, lot_code, as_at_date, NULL,
    row_number() OVER (PARTITION BY lot_code ORDER BY as_at_date)
FROM lot_nets WHERE is_last IS NULL
UNION ALL SELECT 'price', src_seq, product_id::VARCHAR, day, NULL,
    row_number() OVER (PARTITION BY product_id ORDER BY day, src_seq)
FROM price_points WHERE file_date IS NULL
UNION ALL SELECT 'product_stock', src_seq, product_id::VARCHAR, day, nordic_item_number, position FROM movements
