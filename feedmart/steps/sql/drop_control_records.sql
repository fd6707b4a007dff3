SELECT src_seq, file_date, start_tag FROM data_lines
