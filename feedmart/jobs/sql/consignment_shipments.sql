SELECT c.src_seq, distributor_id AS to_org_id, distributor_address_id AS address_id, 9999::BIGINT AS facility_id,
    c.transaction_date AS transaction_date_text, c.product_id, c.qty, k.lot_code,
    CASE WHEN k.lot_code IN (SELECT lot_code FROM loaded_lot_nets) THEN 'lot'
        WHEN k.lot_code IS NULL
            AND c.product_id IN (SELECT product_id FROM loaded_snapshots WHERE NOT purged AND facility_id = 9999)
            THEN 'product'
        ELSE 'none' END AS stock_link
FROM consignment_lines c
LEFT JOIN (SELECT lot_code FROM lot_outcomes WHERE outcome = 'new' OR linked_lot_id IS NOT NULL) k ON k.lot_code = c.lot
WHERE line_status = 'OK'
