SELECT lot_code, as_at_date, qty, amount FROM lot_nets WHERE is_last IS NULL
