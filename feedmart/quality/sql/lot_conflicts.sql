SELECT lot AS lot_code, count(*) AS lines, count(*) FILTER (good) AS good_lines,
    count(DISTINCT product_id) FILTER (good) AS products, count(DISTINCT expiry) FILTER (good) AS expiry_dates,
    min(expiry) FILTER (good) AS min_expiry, max(expiry) FILTER (good) AS max_expiry,
    coalesce(min(src_seq) FILTER (good) > min(src_seq), false) AS hidden
FROM (SELECT *, expiry IS NOT NULL AND product_id IS NOT NULL AS good FROM product_lines WHERE length(lot) > 1)
GROUP BY lot HAVING hidden OR products > 1 OR expiry_dates > 1
