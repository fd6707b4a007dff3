SELECT s.src_seq, period_id, area_id, org_id, currency_id, product_group_id, missing
FROM street_lines s LEFT JOIN reject_texts r ON r.src_seq = s.src_seq AND reject_table = 'SALES_FACT_REJECT'
WHERE period_id IS NOT NULL
