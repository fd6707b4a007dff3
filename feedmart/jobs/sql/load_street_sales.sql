SELECT period_id, area_id, org_id, currency_id, product_group_id, org_type, qty, local_value, euro_value,
    distributor_id AS provider_org_id, 'PACKS' AS unit, 'STRTSLS' AS sales_type
FROM sales_facts, site
