SELECT src_seq, product_id, opening_date, opening_qty, if(product_id IS NULL, concat('PRODUCT:', item_key), NULL)
    AS missing
FROM staged_products LEFT JOIN openings USING (product_id) WHERE flow = 'CSTK' AND qty <> 0 AND day IS NOT NULL
