SELECT product_id,
    CASE WHEN expiry < report_date THEN 'expired' WHEN expiry - report_date <= 90 THEN '0_90'
        WHEN expiry - report_date <= 180 THEN '91_180' WHEN expiry - report_date <= 365 THEN '181_365'
        ELSE 'later' END AS bucket,
    count(*) AS lots, sum(net)::DECIMAL(18,3) AS qty, min(expiry) AS first_expiry
FROM lot_outcomes JOIN (
    SELECT lot, sum(qty) AS net FROM staged_lines, file_span WHERE flow = 'CSTK' AND day <= report_date GROUP BY lot
) USING (lot), file_span
WHERE good AND length(lot) > 2 AND net > 0
GROUP BY ALL
