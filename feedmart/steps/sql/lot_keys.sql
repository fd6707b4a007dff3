SELECT src_seq, lot_code, outcome, if(good, product_id, NULL) AS product_id,
    if(outcome = 'H', concat('PRODUCT:', item_key), NULL) AS missing
FROM lot_outcomes
