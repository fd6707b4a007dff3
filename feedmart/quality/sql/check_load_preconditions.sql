WITH lines AS (SELECT * FROM data_lines JOIN line_dimensions USING (src_seq))
SELECT 'distributor' AS check_name, (SELECT distributor_id IS NOT NULL FROM site) AS passed, count(*) AS lines
FROM lines WHERE is_street OR is_consignment
UNION ALL SELECT 'distributor_address', (SELECT distributor_address_id IS NOT NULL FROM site), count(*)
FROM lines WHERE is_consignment
UNION ALL SELECT 'country_area', (SELECT country_id IS NOT NULL FROM site), count(*)
FROM lines WHERE is_stock OR is_street OR is_consignment
UNION ALL SELECT 'default_area', (SELECT default_area_id IS NOT NULL FROM site), count(*)
FROM lines WHERE is_street AND own_area_id IS NULL
UNION ALL SELECT 'default_currency', (SELECT default_currency_id IS NOT NULL FROM site), count(*)
FROM lines WHERE (is_street OR is_consignment) AND own_currency_id IS NULL
UNION ALL SELECT 'street_dates', count(*) = 0, count(*)
FROM lines WHERE is_street AND transaction_date IS NOT NULL AND day IS NULL
UNION ALL SELECT 'stock_dates', count(*) = 0, count(*)
FROM lines WHERE is_stock AND transaction_date IS NOT NULL AND day IS NULL
