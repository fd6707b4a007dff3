SELECT *, if(sold_qty > 0, 28 * greatest(qty, 0)::DOUBLE / sold_qty::DOUBLE, NULL) AS days_of_cover
FROM (
    SELECT product_id, balance AS qty, (
        SELECT coalesce(sum(s.qty), 0)::DECIMAL(18,3) FROM staged_products s
        WHERE flow = 'SSAL' AND s.product_id = b.product_id AND s.day BETWEEN b.day - 27 AND b.day) AS sold_qty
    FROM true_balances b JOIN file_span ON day = report_date)
