SELECT c.src_seq, order_status AS status, distributor_id AS buyer_org_id, currency_id, missing
FROM consignment_lines c LEFT JOIN reject_texts r ON r.src_seq = c.src_seq AND reject_table = 'CUST_ORDER_REJECT'
