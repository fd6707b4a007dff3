SELECT src_seq, lot AS lot_code, xref_id IS NOT NULL AS found, target_id AS lot_id
FROM data_lines LEFT JOIN lot_links ON source_key = lot
