SELECT lot_code, as_at_date, sum(qty)::DECIMAL(18,3) AS qty, sum(amount) AS amount,
    if(count(*) = 2, 'updated', 'inserted') AS change
FROM lot_nets_of_two_loads GROUP BY lot_code, as_at_date HAVING bool_or(is_last)
