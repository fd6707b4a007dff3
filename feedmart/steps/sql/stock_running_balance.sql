SELECT src_seq, product_id, day AS movement_date, position, qty, balance, backdated
FROM movement_balances WHERE NOT purged
