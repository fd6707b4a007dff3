SELECT lot_code, as_at_date, qty, amount, 9999::BIGINT AS facility_id, 'Unknown' AS location FROM loaded_lot_nets
