SELECT item_key, CASE WHEN day IS NULL THEN 'date' WHEN own_currency_id IS NULL THEN 'currency' ELSE 'link' END
    AS reason,
    count(*) AS lines, max(file_date) AS last_file_date
FROM data_lines JOIN line_dimensions USING (src_seq)
WHERE src_seq IN (SELECT src_seq FROM routed_lines EXCEPT SELECT src_seq FROM price_quotes)
GROUP BY ALL
