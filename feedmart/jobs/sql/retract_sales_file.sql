SELECT period_id, area_id, org_id, currency_id, product_group_id,
    if(bool_and(qty IS NOT NULL) FILTER (stays), sum(qty) FILTER (stays), NULL)::DECIMAL(18,3) AS qty,
    if(bool_and(local_value IS NOT NULL) FILTER (stays), sum(local_value) FILTER (stays), NULL) AS local_value,
    if(bool_and(euro_value IS NOT NULL) FILTER (stays), sum(euro_value) FILTER (stays), NULL) AS euro_value,
    CASE WHEN bool_and(stays) THEN 'kept' WHEN bool_or(stays) THEN 'updated' ELSE 'deleted' END AS change
FROM (SELECT *, file_date NOT IN (first_date, report_date) AS stays FROM sales, file_span)
GROUP BY period_id, area_id, org_id, currency_id, product_group_id
