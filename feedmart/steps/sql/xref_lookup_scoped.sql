SELECT src_seq, lot AS lot_code, xref_id IS NOT NULL AS found, target_id AS lot_id
FROM data_lines LEFT JOIN (
    SELECT * FROM xref_rows
    WHERE hold_flag IN ('V', 'L') AND source_system = 'FEED' AND source_table = 'FEED' AND target_table = 'LOT'
) ON source_key = lot
QUALIFY row_number() OVER (PARTITION BY src_seq ORDER BY xref_id) = 1
