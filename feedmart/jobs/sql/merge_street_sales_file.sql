SELECT period_id, area_id, org_id, currency_id, product_group_id, qty, local_value, euro_value,
    CASE WHEN last_file < report_date THEN 'kept' WHEN first_file = report_date THEN 'inserted' ELSE 'updated' END
        AS change
FROM sales_facts, file_span
