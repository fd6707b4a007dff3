SELECT DISTINCT src_seq, document_type, owner, reason_code, customer_number_1, qty, list_price_purchase
FROM routed_lines
