SELECT src_seq, qty, 'PACKS' AS unit, line_status <> 'E' AS complete FROM consignment_lines
