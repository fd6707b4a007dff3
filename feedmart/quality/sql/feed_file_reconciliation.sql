SELECT f.file_date, count(*) AS file_rows, count(*) - count(d.src_seq) AS dropped_rows,
    count(*) FILTER (NOT (is_stock OR is_street OR is_consignment)) AS unrouted_lines,
    count(*) FILTER (is_stock OR is_street OR is_consignment) AS routed_lines,
    count(*) FILTER (is_stock) AS stock_lines, count(*) FILTER (is_street) AS street_lines,
    count(*) FILTER (is_consignment) AS consignment_lines,
    count(*) FILTER (f.src_seq IN (SELECT src_seq FROM staged_lines WHERE NOT translated)) AS untranslated_lines,
    count(*) FILTER (f.src_seq IN (SELECT src_seq FROM movements)) AS movement_lines,
    count(*) FILTER (f.src_seq IN (SELECT src_seq FROM sales)) AS sold_lines,
    count(*) FILTER (f.src_seq IN (SELECT src_seq FROM waiting_lines)) AS pending_lines
FROM feed f LEFT JOIN data_lines d ON d.src_seq = f.src_seq
GROUP BY f.file_date
