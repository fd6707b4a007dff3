WITH firsts AS (
    SELECT lot, file_date, product_id, expiry, expiry IS NOT NULL AND product_id IS NOT NULL AS good
    FROM product_lines WHERE length(lot) > 1
    QUALIFY row_number() OVER (PARTITION BY lot, file_date ORDER BY src_seq) = 1),
written AS (
    SELECT lot AS lot_code, arg_max(product_id, file_date) AS product_id, arg_max(expiry, file_date) AS expiry_date,
        min(file_date) AS first_file_date, count(*) FILTER (changed) AS changes
    FROM (
        SELECT *, product_id <> lag(product_id) OVER files OR expiry <> lag(expiry) OVER files AS changed
        FROM firsts WHERE good WINDOW files AS (PARTITION BY lot ORDER BY file_date))
    GROUP BY lot)
SELECT *, (
    SELECT count(*) FROM firsts f
    WHERE f.lot = w.lot_code AND f.file_date < w.first_file_date
        AND NOT EXISTS (SELECT 1 FROM lot_links WHERE source_key = f.lot)) AS rejects
FROM written w
