SELECT lot_code, src_seq, outcome, if(good, product_id, NULL) AS product_id, if(good, expiry, NULL) AS expiry_date,
    linked_lot_id
FROM lot_outcomes
