SELECT reject_table, src_seq, reject_status, lot_code, product_id, currency_id, qty, 'FEED' AS source_system,
    first_batch_id AS batch_id, org_id, row_date
FROM next_batch, load_rejects JOIN (
    SELECT 'LOT_REJECT' AS reject_table, src_seq, lot_code, expiry AS row_date FROM lot_outcomes
    UNION ALL BY NAME SELECT 'PRODUCT_STOCK_REJECT' AS reject_table, src_seq, day AS row_date FROM data_lines
    UNION ALL BY NAME SELECT 'SALES_FACT_REJECT' AS reject_table, src_seq, currency_id, qty, org_id, day AS row_date
        FROM street_lines
    UNION ALL BY NAME SELECT 'CUST_ORDER_REJECT' AS reject_table, src_seq, currency_id, distributor_id AS org_id,
        trimmed_day AS row_date FROM consignment_lines
    UNION ALL BY NAME SELECT 'SHIPMENT_REJECT' AS reject_table, src_seq, distributor_id AS org_id FROM consignment_lines
    UNION ALL BY NAME SELECT unnest(['ORDER_LINE_REJECT', 'SHIPMENT_LINE_REJECT']) AS reject_table, src_seq, product_id,
        qty FROM consignment_lines) USING (reject_table, src_seq)
