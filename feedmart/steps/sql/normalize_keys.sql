SELECT src_seq, item_key, customer_key, lpad(customer_key, 8, '0') AS directory_key,
    lpad(subgeoreg_1, 3, '0') AS brick_number
FROM data_lines
