SELECT src_seq, xref_id IS NOT NULL AS found, xref_id, target_id AS org_id
FROM data_lines LEFT JOIN (
    SELECT * FROM xref_rows
    WHERE hold_flag IN ('V', 'L') AND source_system = 'FEED' AND source_table = 'FEED' AND target_table = 'ORG'
) ON source_key = customer_key
QUALIFY row_number() OVER (PARTITION BY src_seq ORDER BY xref_id) = 1
