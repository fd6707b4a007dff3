SELECT src_seq, trimmed_day AS order_date, order_status <> 'E' AS complete FROM consignment_lines
