SELECT src_seq, file_date, first(src_seq) OVER copies AS first_src_seq, first(file_date) OVER copies AS first_file_date,
    row_number() OVER copies AS copy_number
FROM data_lines
WINDOW copies AS (
    PARTITION BY
        start_tag, transaction_date, principal_number, item_number, nordic_item_number, principal_item_number,
        ean_code, customer_number_1, georeg_1, subgeoreg_1, country_1, customer_number_2, georeg_2, subgeoreg_2,
        country_2, warehouse, transaction_type, simplified_document_type, document_type, reason_code, return_reason,
        order_date, order_number, order_line, customer_order_number, principals_order_number, currency, owner, lot,
        expiry_date, lot_status, qty, backorder_date, gross_value, discount, net_value, vat_value, vat_percentage,
        list_price_purchase, list_price_sales, product_class
    ORDER BY src_seq)
QUALIFY copy_number > 1
