SELECT src_seq FROM feed_rows WHERE reason_code IS NULL
