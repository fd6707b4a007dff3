SELECT flow, src_seq, qty, gross_value, discount, net_value, vat_value FROM staged_lines
