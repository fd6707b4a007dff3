SELECT flow, src_seq, qty, local_value, euro_value FROM staged_lines
