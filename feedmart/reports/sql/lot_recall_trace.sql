SELECT lot AS lot_code, customer_number_1 AS customer_number, org_id,
    (sum(qty) FILTER (qty > 0))::DECIMAL(18,3) AS delivered_qty, sum(if(qty < 0, -qty, 0))::DECIMAL(18,3)
        AS returned_qty,
    min(day) FILTER (qty > 0) AS first_day, max(day) FILTER (qty > 0) AS last_day,
    sum(if(qty > 0 AND day > expiry, qty, 0))::DECIMAL(18,3) AS expired_qty
FROM street_lines WHERE length(lot) > 2 AND customer_number_1 IS NOT NULL
GROUP BY ALL HAVING bool_or(qty > 0)
