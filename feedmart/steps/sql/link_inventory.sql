SELECT src_seq, product_id, lot_code,
    if(lot_code IN (SELECT lot_code FROM loaded_lot_nets), lot_code, NULL) AS snapshot_lot_code,
    if(lot_code IS NULL
        AND product_id IN (SELECT product_id FROM loaded_snapshots WHERE NOT purged AND facility_id = 9999),
        product_id, NULL) AS snapshot_product_id
FROM product_lines
LEFT JOIN (SELECT lot_code FROM lot_outcomes WHERE outcome = 'new' OR linked_lot_id IS NOT NULL) ON lot_code = lot
WHERE is_consignment
