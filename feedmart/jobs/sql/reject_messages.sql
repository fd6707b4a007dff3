SELECT reject_table, src_seq, reject_status, if(reject_status = 'E', 'N', 'H') AS message_type, message
FROM reject_texts
