SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, min(balance) AS lowest_qty,
    bool_or(day = report_date) AS ongoing
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY product_id ORDER BY day))::INT AS spell
    FROM true_balances, file_span WHERE day BETWEEN first_date AND report_date AND balance <= 0)
GROUP BY product_id, spell
