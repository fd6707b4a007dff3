SELECT product_id, as_at_date, balance AS qty FROM closing_balances WHERE NOT purged
