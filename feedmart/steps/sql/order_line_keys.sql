SELECT c.src_seq, line_status AS status, distributor_address_id AS address_id, product_id, missing
FROM consignment_lines c LEFT JOIN reject_texts r ON r.src_seq = c.src_seq AND reject_table = 'ORDER_LINE_REJECT'
