SELECT src_seq, distributor_id AS buyer_org_id, currency_id, trimmed_day AS order_date,
    if(line_status = 'OK', distributor_address_id, NULL) AS address_id, if(line_status = 'OK', 'PACKS', NULL) AS unit,
    if(line_status = 'OK', product_id, NULL) AS product_id, if(line_status = 'OK', qty, NULL) AS qty,
    if(line_status = 'OK', list_price_purchase, NULL) AS list_price
FROM consignment_lines WHERE order_status = 'OK'
