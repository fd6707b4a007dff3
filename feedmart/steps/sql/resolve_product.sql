SELECT src_seq, item_key, principal_item_number, product_id FROM product_lines
