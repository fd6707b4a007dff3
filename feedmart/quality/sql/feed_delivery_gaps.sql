WITH files AS (
    SELECT file_date, count(*) FILTER (is_data) AS line_count,
        first(start_tag ORDER BY src_seq) IS DISTINCT FROM 'HDR'
            OR last(start_tag ORDER BY src_seq) IS DISTINCT FROM 'END' AS cut_off
    FROM (SELECT *, coalesce(start_tag, 'TMR') = 'TMR' AS is_data FROM feed_rows) GROUP BY file_date),
days AS (
    SELECT *, (SELECT quantile_disc(line_count, 0.5) FROM files f WHERE (f.file_date - d.file_date) % 7 = 0)
        AS usual_lines
    FROM (SELECT unnest(generate_series(first_date, report_date, INTERVAL 1 DAY))::DATE AS file_date FROM file_span) d)
SELECT file_date, coalesce(line_count, 0) AS data_lines, usual_lines,
    CASE WHEN line_count IS NULL THEN 'missing' WHEN cut_off THEN 'cut_off' WHEN line_count < usual_lines / 2
        THEN 'thin'
        WHEN line_count > 2 * usual_lines THEN 'swollen' ELSE 'ok' END AS verdict
FROM days LEFT JOIN files USING (file_date)
