SELECT table_name, key_columns, sum(copies)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
    (sum(copies) - count(*))::BIGINT AS surplus_rows
FROM (
    SELECT 'xref', 'xref_id', count(*) FROM xref GROUP BY xref_id
    UNION ALL SELECT 'product', 'product_id', count(*) FROM product GROUP BY product_id
    UNION ALL SELECT 'org', 'org_id', count(*) FROM org GROUP BY org_id
    UNION ALL SELECT 'org_address', 'address_id', count(*) FROM org_address GROUP BY address_id
    UNION ALL SELECT 'code_translation', 'translation_id', count(*) FROM code_translation GROUP BY translation_id
    UNION ALL SELECT 'geo_area', 'area_id', count(*) FROM geo_area GROUP BY area_id
    UNION ALL SELECT 'currency', 'currency_id', count(*) FROM currency GROUP BY currency_id
    UNION ALL SELECT 'calendar_period', 'period_id', count(*) FROM calendar_period GROUP BY period_id
    UNION ALL SELECT 'item_price', 'price_id', count(*) FROM item_price GROUP BY price_id
    UNION ALL SELECT 'product_stock', 'product_stock_id', count(*) FROM product_stock GROUP BY product_stock_id
    UNION ALL SELECT 'item_price', 'product_id, effective_date', count(*)
        FROM item_price GROUP BY product_id, effective_date
    UNION ALL SELECT 'product_stock', 'facility_id, product_id, as_at_date', count(*)
        FROM product_stock GROUP BY facility_id, product_id, as_at_date
) counted(table_name, key_columns, copies)
GROUP BY ALL
