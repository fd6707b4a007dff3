SELECT stage, facility_id, product_id, as_at_date, qty, source_system, stored_stock_id FROM (
    SELECT 'history' AS stage, first_qty AS qty, * FROM snapshots_of_two_loads WHERE first_qty IS NOT NULL
    UNION ALL SELECT 'day', second_qty, * FROM snapshots_of_two_loads
    UNION ALL SELECT 'purged', second_qty, * FROM snapshots_of_two_loads WHERE source_system IS DISTINCT FROM 'FEED')
QUALIFY row_number() OVER (PARTITION BY stage, facility_id, product_id ORDER BY as_at_date DESC, stored_stock_id) = 1
