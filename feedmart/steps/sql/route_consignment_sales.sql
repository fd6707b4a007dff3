SELECT src_seq, document_type, owner, reason_code, customer_number_1, qty FROM data_lines WHERE is_consignment
