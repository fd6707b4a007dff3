SELECT flow, src_seq, translated, event_code, event_type, reason_code2, qty, gross_value, discount, net_value,
    vat_value, list_price_purchase, list_price_sales
FROM staged_lines
