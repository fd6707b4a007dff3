WITH accepted AS (
    SELECT lot AS lot_code, product_id, expiry AS expiry_date, file_date = report_date AS in_last
    FROM product_lines, file_span WHERE length(lot) > 1
    QUALIFY row_number() OVER (PARTITION BY lot, file_date = report_date ORDER BY src_seq) = 1
        AND expiry IS NOT NULL AND product_id IS NOT NULL)
SELECT n.lot_code, n.product_id, n.expiry_date, if(o.lot_code IS NULL, 'inserted', 'updated') AS change
FROM accepted n LEFT JOIN accepted o ON o.lot_code = n.lot_code AND NOT o.in_last
WHERE n.in_last AND (o.lot_code IS NULL OR o.product_id <> n.product_id OR o.expiry_date <> n.expiry_date)
