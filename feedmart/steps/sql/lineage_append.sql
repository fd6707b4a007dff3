SELECT lot_code, product_id, 0 AS purchased_flag, expiry AS expiry_date, 'FEED' AS source_system,
    first_batch_id AS batch_id, file_date
FROM lot_outcomes, next_batch WHERE outcome = 'new'
