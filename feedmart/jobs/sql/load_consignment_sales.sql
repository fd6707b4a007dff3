SELECT src_seq, order_status, shipment_status, line_status,
    if(order_status = 'OK', trimmed_day, NULL) AS order_date, if(order_status = 'OK', currency_id, NULL) AS currency_id,
    if(line_status = 'OK', product_id, NULL) AS product_id, if(line_status = 'OK', qty, NULL) AS qty,
    if(line_status = 'OK', local_value, NULL) AS local_value, if(line_status = 'OK', euro_value, NULL) AS euro_value
FROM consignment_lines
