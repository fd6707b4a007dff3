SELECT reject_table, src_seq, len(misses)::INT AS misses, message FROM reject_texts
