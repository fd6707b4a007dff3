SELECT target_table,
    CASE WHEN report_date - since IS NULL THEN 'unknown' WHEN report_date - since > 365 THEN 'older'
        WHEN report_date - since > 90 THEN '91_365' WHEN report_date - since > 30 THEN '31_90' ELSE '0_30' END AS age,
    count(*) AS keys, sum(holds)::BIGINT AS holds, min(since) AS oldest
FROM file_span, (
    SELECT target_table, source_key, count(*) AS holds, make_timestamp(epoch_us(min(created_at)))::DATE AS since
    FROM stored_holds GROUP BY ALL)
GROUP BY ALL
