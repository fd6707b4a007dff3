SELECT lot_code, src_seq, file_date, expiry_date AS expiry_text, item_key, principal_item_number FROM lot_outcomes
