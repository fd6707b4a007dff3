SELECT period_id, area_id, org_id, currency_id, product_group_id, qty, local_value, euro_value, lines,
    if(first_file = report_date, 'inserted', 'updated') AS change
FROM sales_facts JOIN file_span ON last_file = report_date
