SELECT 'xref' AS table_name, 'target_id' AS column_name, xref_id AS row_id, target_id AS missing_id FROM xref
WHERE hold_flag IN ('V', 'L') AND target_id IS NOT NULL AND (
    target_table = 'PRODUCT' AND target_id NOT IN (SELECT product_id FROM product)
    OR target_table = 'ORG' AND target_id NOT IN (SELECT org_id FROM org))
UNION ALL SELECT 'org', 'brick_area_id', org_id, brick_area_id FROM org
ANTI JOIN geo_area ON area_id = brick_area_id WHERE brick_area_id IS NOT NULL
UNION ALL SELECT 'org_address', 'org_id', address_id, org_id FROM org_address
ANTI JOIN org USING (org_id) WHERE org_id IS NOT NULL
UNION ALL SELECT 'item_price', 'product_id', price_id, product_id FROM item_price
ANTI JOIN product USING (product_id) WHERE product_id IS NOT NULL
UNION ALL SELECT 'item_price', 'currency_id', price_id, currency_id FROM item_price
ANTI JOIN currency USING (currency_id) WHERE currency_id IS NOT NULL
UNION ALL SELECT 'item_price', 'area_id', price_id, area_id FROM item_price
ANTI JOIN geo_area USING (area_id) WHERE area_id IS NOT NULL
UNION ALL SELECT 'product_stock', 'product_id', product_stock_id, product_id FROM product_stock
ANTI JOIN product USING (product_id)
