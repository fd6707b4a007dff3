SELECT f.xref_id, f.target_table, f.source_key AS item_key, f.target_id, e.target_id AS effective_id,
    CASE WHEN e.xref_id IS NULL THEN 'absent' WHEN e.target_id IS DISTINCT FROM f.target_id THEN 'differs'
        ELSE 'agrees' END AS verdict,
    (SELECT count(DISTINCT src_seq) FROM routed_lines r WHERE r.item_key = f.source_key) AS lines
FROM key_links f
LEFT JOIN key_links e ON e.source_system = 'ERP' AND e.target_table = f.target_table AND e.source_key = f.source_key
WHERE f.source_system = 'FEED' AND f.target_table IN ('PRODUCT', 'PRODUCT_GROUP')
