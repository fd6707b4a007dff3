SELECT flow, 'translation' AS kind, src_seq, 'W' AS severity,
    concat('No Translation for: ', document_type, owner, reason_code) AS message
FROM staged_lines WHERE NOT translated
UNION ALL
SELECT 'CSTK', 'opening', src_seq, 'W', concat(item_key, ' :Initial stock value assumed 0')
FROM movements WHERE position = 1 AND product_id NOT IN (SELECT product_id FROM own_snapshots)
UNION ALL
SELECT 'CSTK', 'update', src_seq, 'I', 'Updated row' FROM movements m
QUALIFY position > min(position) OVER (PARTITION BY product_id, day)
    OR EXISTS (SELECT 1 FROM own_snapshots s WHERE s.product_id = m.product_id AND s.as_at_date = m.day)
