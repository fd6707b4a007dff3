SELECT lot_code, as_at_date, sum(qty)::DECIMAL(18,3) AS qty,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_last) THEN 'inserted' ELSE 'kept' END AS change
FROM lot_nets_of_two_loads GROUP BY lot_code, as_at_date
