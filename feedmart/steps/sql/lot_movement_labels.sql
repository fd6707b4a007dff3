SELECT lot_code, as_at_date, src_seq, document_type, reason_code2 FROM lot_nets WHERE is_last IS NULL
