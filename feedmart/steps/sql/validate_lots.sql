SELECT lot_code, src_seq, expiry AS expiry_date, expiry IS NOT NULL AS complete FROM lot_outcomes
