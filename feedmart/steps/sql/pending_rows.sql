SELECT src_seq, file_date, waits_for FROM waiting_lines
