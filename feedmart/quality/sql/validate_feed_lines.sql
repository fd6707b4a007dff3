SELECT src_seq, field AS rule, file_date, problem, raw_value
FROM date_problems JOIN data_lines USING (src_seq)
WHERE problem IS NOT NULL AND (field = 'transaction_date' OR length(lot) > 1)
UNION ALL
SELECT src_seq, 'qty', file_date, 'absent', NULL FROM data_lines WHERE qty IS NULL
