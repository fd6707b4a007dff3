SELECT src_seq, day, period_id FROM street_lines WHERE period_id IS NOT NULL
