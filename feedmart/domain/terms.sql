-- The tables, with empty text as null.
feed_rows AS (
    SELECT * REPLACE (
        nullif(start_tag, '') AS start_tag, nullif(transaction_date, '') AS transaction_date,
        nullif(principal_number, '') AS principal_number, nullif(item_number, '') AS item_number,
        nullif(principal_item_number, '') AS principal_item_number, nullif(ean_code, '') AS ean_code,
        nullif(georeg_1, '') AS georeg_1, nullif(subgeoreg_1, '') AS subgeoreg_1,
        nullif(country_1, '') AS country_1, nullif(customer_number_2, '') AS customer_number_2,
        nullif(georeg_2, '') AS georeg_2, nullif(subgeoreg_2, '') AS subgeoreg_2,
        nullif(country_2, '') AS country_2, nullif(warehouse, '') AS warehouse,
        nullif(transaction_type, '') AS transaction_type,
        nullif(simplified_document_type, '') AS simplified_document_type,
        nullif(document_type, '') AS document_type, nullif(reason_code, '') AS reason_code,
        nullif(return_reason, '') AS return_reason, nullif(order_date, '') AS order_date,
        nullif(order_number, '') AS order_number, nullif(order_line, '') AS order_line,
        nullif(customer_order_number, '') AS customer_order_number,
        nullif(principals_order_number, '') AS principals_order_number, nullif(currency, '') AS currency,
        nullif(owner, '') AS owner, nullif(lot, '') AS lot, nullif(expiry_date, '') AS expiry_date,
        nullif(lot_status, '') AS lot_status, nullif(backorder_date, '') AS backorder_date,
        nullif(vat_percentage, '') AS vat_percentage, nullif(product_class, '') AS product_class)
    FROM feed)

xref_rows AS (
    SELECT * REPLACE (
        nullif(source_system, '') AS source_system, nullif(source_table, '') AS source_table,
        nullif(source_key, '') AS source_key, nullif(target_table, '') AS target_table,
        nullif(hold_flag, '') AS hold_flag, nullif(log_table, '') AS log_table,
        nullif(created_by, '') AS created_by)
    FROM xref)

product_rows AS (
    SELECT * REPLACE (
        nullif(product_code, '') AS product_code)
    FROM product)

org_rows AS (
    SELECT * REPLACE (
        nullif(business_name, '') AS business_name, nullif(short_name, '') AS short_name,
        nullif(org_type, '') AS org_type)
    FROM org)

address_rows AS (
    SELECT * REPLACE (
        nullif(address_type, '') AS address_type, nullif(postcode, '') AS postcode)
    FROM org_address)

directory_rows AS (
    SELECT * REPLACE (
        nullif(customer_key, '') AS customer_key, nullif(name, '') AS name, nullif(address, '') AS address,
        nullif(city, '') AS city, nullif(postcode, '') AS postcode, nullif(region, '') AS region)
    FROM customer_directory)

stored_prices AS (
    SELECT * REPLACE (
        nullif(price_type, '') AS price_type, nullif(status, '') AS status, nullif(org_type, '') AS org_type,
        nullif(source_system, '') AS source_system)
    FROM item_price)

stored_snapshots AS (
    SELECT * REPLACE (
        nullif(status, '') AS status, nullif(location, '') AS location,
        nullif(source_system, '') AS source_system)
    FROM product_stock)

translation_rows AS (
    SELECT * REPLACE (
        nullif(doc_type, '') AS doc_type, nullif(owner, '') AS owner, nullif(reason_code, '') AS reason_code,
        nullif(event_code, '') AS event_code, nullif(event_type, '') AS event_type,
        nullif(reason_code2, '') AS reason_code2)
    FROM code_translation)

area_rows AS (
    SELECT * REPLACE (
        nullif(area_type, '') AS area_type, nullif(brick_number, '') AS brick_number,
        nullif(iso_code, '') AS iso_code)
    FROM geo_area)

-- The ids that are the same for every line.
site AS (
    SELECT d.distributor_id,
        (SELECT min(address_id) FROM org_address WHERE org_id = d.distributor_id) AS distributor_address_id,
        (SELECT min(area_id) FROM geo_area WHERE area_type = 'COUNTRY' AND iso_code = 'SE') AS country_id,
        (SELECT min(area_id) FROM geo_area WHERE brick_number = '099') AS default_area_id,
        (SELECT min(currency_id) FROM currency WHERE currency_code = 'SEK') AS default_currency_id
    FROM (SELECT min(org_id) AS distributor_id FROM org WHERE business_name = 'Distributor') d)

-- The id of the first batch that is run on these tables.
next_batch AS (
    SELECT greatest(max(batch_id), 0) + 1 AS first_batch_id
    FROM (SELECT batch_id FROM item_price UNION ALL SELECT batch_id FROM product_stock))

file_span AS (SELECT min(file_date) AS first_date, max(file_date) AS report_date FROM feed)

-- Each key's usable crosswalk row with the lowest id.
key_links AS (
    SELECT * FROM xref_rows WHERE hold_flag IN ('V', 'L')
    QUALIFY row_number() OVER (PARTITION BY source_system, target_table, source_key ORDER BY xref_id) = 1)

customer_links AS (SELECT * FROM key_links WHERE source_system = 'FEED' AND target_table = 'ORG')

lot_links AS (SELECT * FROM key_links WHERE source_system = 'FEED' AND target_table = 'LOT')

group_links AS (SELECT * FROM key_links WHERE source_system = 'ERP' AND target_table = 'PRODUCT_GROUP')

product_links AS (SELECT * FROM key_links WHERE source_system = 'ERP' AND target_table = 'PRODUCT')

stored_holds AS (SELECT * FROM xref_rows WHERE source_system = 'FEED' AND hold_flag = 'H')

-- The feed without headers and footers, with each line's dates, keys and routes.
data_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_date, '[1-9][0-9]{7}')
            THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS day,
        CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[1-9][0-9]{7}')
            THEN try_strptime(trim(transaction_date, ' '), '%Y%m%d')::DATE END AS trimmed_day,
        CASE WHEN regexp_full_match(expiry_date, '[1-9][0-9]{7}')
            THEN try_strptime(expiry_date, '%Y%m%d')::DATE END AS expiry,
        CASE WHEN regexp_full_match(trim(expiry_date, ' '), '[1-9][0-9]{7}')
            THEN try_strptime(trim(expiry_date, ' '), '%Y%m%d')::DATE END AS trimmed_expiry,
        CASE WHEN nordic_item_number BETWEEN 0 AND 999999 THEN printf('%06d', nordic_item_number)
            ELSE nordic_item_number::VARCHAR END AS item_key,
        customer_number_1::VARCHAR AS customer_key,
        coalesce(document_type IN ('OP', 'O4', 'O1', 'T1', 'TU', 'TP', 'CN', 'SA', 'SG', 'SO', 'TE', 'CO', 'OS',
            'S5', 'S8', 'I1', 'I2', 'IA', 'IE', 'IF', 'IG', 'IH', 'IO'), false) AS is_stock,
        coalesce(document_type IN ('SO', 'SA', 'SF', 'SG', 'SD', 'CO', 'CR', 'CU', 'TE') AND qty <> 0, false)
            AS is_street,
        coalesce(reason_code = 'I21'
            OR owner = 'P' AND (
                document_type IN ('IF', 'S8', 'SA', 'SO', 'SD', 'SG', 'CO', 'PI', 'IM', 'TA')
                OR document_type IN ('T1', 'TU') AND customer_number_1 BETWEEN 3384 AND 3387
                OR document_type = 'I1' AND reason_code LIKE 'W%'
                OR document_type = 'CR' AND reason_code IN ('R02', 'R03', 'R04', 'R05', 'R11'))
            OR owner = 'T' AND (
                document_type = 'T9' OR document_type IN ('T1', 'T8') AND customer_number_1 BETWEEN 3389 AND 3391),
            false) AS is_consignment
    FROM feed_rows WHERE coalesce(start_tag, 'TMR') = 'TMR')

-- Why a line's two dates are not valid, if they aren't.
date_problems AS (
    SELECT src_seq, field, raw_value,
        CASE WHEN parsed IS NOT NULL THEN NULL
            WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'absent'
            WHEN raw_value LIKE '0%' THEN 'zero_led'
            WHEN trimmed IS NOT NULL THEN 'padded'
            ELSE 'malformed' END AS problem
    FROM (
        SELECT src_seq, 'transaction_date', transaction_date, day, trimmed_day FROM data_lines
        UNION ALL SELECT src_seq, 'expiry_date', expiry_date, expiry, trimmed_expiry FROM data_lines
    ) dates(src_seq, field, raw_value, parsed, trimmed))

-- How each item finds its product.
item_products AS (
    SELECT i.nordic_item_number, i.principal_item_number, i.lines,
        CASE WHEN l.xref_id IS NOT NULL THEN 'link' WHEN m.fitting = 1 THEN 'prefix'
            WHEN m.fitting > 1 THEN 'ambiguous' ELSE 'unknown' END AS method,
        CASE WHEN l.xref_id IS NULL THEN m.fitting END AS candidates,
        CASE WHEN l.xref_id IS NOT NULL THEN l.target_id WHEN m.fitting = 1 THEN m.only_id END AS product_id
    FROM (SELECT nordic_item_number, principal_item_number, item_key, count(*) AS lines FROM data_lines GROUP BY ALL) i
    LEFT JOIN product_links l ON l.source_key = i.item_key,
    LATERAL (
        SELECT count(*) AS fitting, min(product_id) AS only_id FROM product_rows
        WHERE product_code LIKE coalesce(i.principal_item_number, '') || '%') m)

product_lines AS (
    SELECT d.*, i.product_id FROM data_lines d
    JOIN item_products i ON i.nordic_item_number IS NOT DISTINCT FROM d.nordic_item_number
        AND i.principal_item_number IS NOT DISTINCT FROM d.principal_item_number)

-- Each line once per route.
routed_lines AS (
    SELECT 'CSTK' AS flow, * FROM data_lines WHERE is_stock
    UNION ALL SELECT 'SSAL', * FROM data_lines WHERE is_street
    UNION ALL SELECT 'CSAL', * FROM data_lines WHERE is_consignment)

-- Each routed line with its first translation, if any.
translated_lines AS (
    SELECT r.*, t.translation_id, t.translation_id IS NOT NULL AS translated, t.event_code, t.event_type,
        t.reason_code2,
        (CASE WHEN t.translation_id IS NULL THEN 1 WHEN flow = 'CSTK' THEN t.stock_mult
            WHEN flow = 'SSAL' THEN t.street_mult ELSE t.consign_mult END)::DECIMAL(19,3) AS factor
    FROM routed_lines r
    LEFT JOIN translation_rows t
        ON t.doc_type = r.document_type AND t.owner = r.owner AND t.reason_code IS NOT DISTINCT FROM r.reason_code
    QUALIFY row_number() OVER (PARTITION BY flow, src_seq ORDER BY t.translation_id) = 1)

-- The routed lines with translated amounts, and their values.
staged_lines AS (
    SELECT *,
        (qty::DECIMAL(19,3) * list_price_purchase)::DECIMAL(38,7) AS local_value,
        (qty::DECIMAL(19,3) * list_price_sales)::DECIMAL(38,7) AS euro_value
    FROM (
        SELECT * REPLACE (
            (qty * factor)::DECIMAL(18,3) AS qty,
            (gross_value * factor)::DECIMAL(18,4) AS gross_value, (discount * factor)::DECIMAL(18,4) AS discount,
            (net_value * factor)::DECIMAL(18,4) AS net_value, (vat_value * factor)::DECIMAL(18,4) AS vat_value)
        FROM translated_lines))

staged_products AS (SELECT s.*, p.product_id FROM staged_lines s JOIN product_lines p USING (src_seq))

-- Each line's own area and currency, and the ones that it is booked to.
line_dimensions AS (
    SELECT src_seq, own_area_id, own_currency_id,
        coalesce(own_area_id, default_area_id) AS area_id, coalesce(own_currency_id, default_currency_id) AS currency_id
    FROM site, (
        SELECT src_seq,
            (SELECT min(area_id) FROM area_rows WHERE brick_number = lpad(d.subgeoreg_1, 3, '0')) AS own_area_id,
            (SELECT min(c.currency_id) FROM currency c WHERE c.currency_code = d.currency) AS own_currency_id
        FROM data_lines d))

street_lines AS (
    SELECT s.*, k.* EXCLUDE (src_seq),
        (SELECT min(period_id) FROM calendar_period WHERE period_type = 'CALENDAR_DAYS' AND start_date = s.day)
            AS period_id,
        c.xref_id IS NOT NULL AS has_customer, c.target_id AS org_id,
        g.xref_id IS NOT NULL AS has_group, g.target_id AS product_group_id,
        o.org_id IS NOT NULL AS has_org, CASE WHEN o.org_id IS NULL THEN 'IP' ELSE o.org_type END AS org_type,
        date_trunc('month', s.day)::DATE AS month
    FROM staged_lines s
    JOIN line_dimensions k USING (src_seq)
    LEFT JOIN customer_links c ON c.source_key = s.customer_key
    LEFT JOIN group_links g ON g.source_key = s.item_key
    LEFT JOIN org_rows o ON o.org_id = c.target_id
    WHERE flow = 'SSAL')

sales AS (SELECT * FROM street_lines WHERE period_id IS NOT NULL AND has_customer AND has_group)

waiting_lines AS (
    SELECT *,
        CASE WHEN period_id IS NULL THEN 'period' WHEN has_group THEN 'customer' WHEN has_customer THEN 'group'
            ELSE 'both' END AS waits_for
    FROM street_lines WHERE period_id IS NULL OR NOT has_customer OR NOT has_group)

sales_facts AS (
    SELECT period_id, area_id, org_id, currency_id, product_group_id, org_type,
        (CASE WHEN bool_and(qty IS NOT NULL) THEN sum(qty) END)::DECIMAL(18,3) AS qty,
        CASE WHEN bool_and(local_value IS NOT NULL) THEN sum(local_value) END AS local_value,
        CASE WHEN bool_and(euro_value IS NOT NULL) THEN sum(euro_value) END AS euro_value,
        count(*) AS lines, min(file_date) AS first_file, max(file_date) AS last_file
    FROM sales GROUP BY period_id, area_id, org_id, currency_id, product_group_id, org_type)

-- Each line that sets a price, once per product.
price_quotes AS (
    SELECT DISTINCT d.src_seq, d.file_date, x.target_id AS product_id, d.day, k.own_currency_id AS currency_id,
        d.list_price_purchase
    FROM data_lines d
    JOIN line_dimensions k USING (src_seq)
    JOIN xref_rows x ON x.source_key = d.item_key AND x.source_system = 'ERP' AND x.target_table = 'PRODUCT'
    WHERE (is_stock OR is_street OR is_consignment) AND day IS NOT NULL AND own_currency_id IS NOT NULL
        AND x.hold_flag IN ('V', 'L') AND x.target_id IS NOT NULL)

-- The distinct prices of each file, and under a null file date those of the feed as one run.
price_points AS (
    SELECT file_date, product_id, day, currency_id, list_price_purchase, min(src_seq) AS src_seq
    FROM price_quotes GROUP BY product_id, day, currency_id, list_price_purchase, ROLLUP (file_date))

kept_prices AS (
    SELECT *, file_date IS NOT NULL AS by_file FROM price_points
    QUALIFY NOT coalesce(list_price_purchase
        = lag(list_price_purchase) OVER (PARTITION BY file_date, product_id ORDER BY day, src_seq), false))

-- The price history after one run over the feed (not by_file), and after a run per file (by_file).
price_histories AS (
    WITH runs AS (SELECT by_file, file_date, product_id, max(day) AS newest FROM kept_prices GROUP BY ALL),
    written AS (
        SELECT by_file, product_id, day AS effective_date, true AS priced,
            last(list_price_purchase ORDER BY file_date, src_seq) AS new_price,
            first(currency_id ORDER BY file_date, src_seq) AS new_currency
        FROM kept_prices GROUP BY ALL),
    merged AS (
        SELECT * FROM (SELECT * FROM stored_prices, (VALUES (false), (true)) modes(by_file))
        FULL JOIN written USING (by_file, product_id, effective_date))
    SELECT by_file, product_id, effective_date, price_id AS stored_price_id,
        if(priced, new_price, unit_price) AS unit_price,
        coalesce((
            SELECT last(if(r.newest = m.effective_date, 'A', 'I') ORDER BY r.file_date) FROM runs r
            WHERE r.by_file = m.by_file AND r.product_id = m.product_id AND r.newest >= m.effective_date), status)
                AS status,
        if(price_id IS NULL, new_currency, currency_id) AS currency_id,
        if(price_id IS NULL, 'CIF', price_type) AS price_type,
        if(price_id IS NULL, 'WLSR', org_type) AS org_type,
        if(price_id IS NULL, country_id, area_id) AS area_id,
        if(price_id IS NULL, 'FEED', source_system) AS source_system
    FROM merged m, site)

-- Each lot's first line, and what the lot load makes of it.
lot_outcomes AS (
    SELECT f.*, f.lot AS lot_code, l.target_id AS linked_lot_id, expiry IS NOT NULL AND product_id IS NOT NULL AS good,
        CASE WHEN l.xref_id IS NOT NULL THEN if(good, 'refreshed', 'skipped')
            WHEN expiry IS NULL THEN 'E' WHEN product_id IS NULL THEN 'H' ELSE 'new' END AS outcome
    FROM (
        SELECT * FROM product_lines WHERE length(lot) > 1
        QUALIFY row_number() OVER (PARTITION BY lot ORDER BY src_seq) = 1) f
    LEFT JOIN lot_links l ON l.source_key = f.lot)

-- Daily lot nets of the last file (is_last), of the files before it, and of the whole feed (null).
lot_nets AS (
    SELECT is_last, lot AS lot_code, day AS as_at_date, sum(qty)::DECIMAL(18,3) AS qty, sum(local_value) AS amount,
        min(src_seq) AS src_seq, first(document_type ORDER BY src_seq) AS document_type,
        first(reason_code2 ORDER BY src_seq) AS reason_code2
    FROM (SELECT *, file_date = report_date AS is_last FROM staged_lines, file_span) s
    WHERE flow = 'CSTK' AND length(lot) > 2 AND day IS NOT NULL
    GROUP BY lot, day, ROLLUP (is_last)
    HAVING sum(s.qty) IS NOT NULL AND (sum(s.qty) <> 0 OR sum(local_value) <> 0))

loaded_lot_nets AS (
    SELECT * FROM lot_nets
    WHERE is_last IS NULL AND lot_code IN (SELECT lot_code FROM lot_outcomes WHERE outcome NOT IN ('E', 'H')))

-- The lot nets that load when the earlier files are one run, and the last file another.
lot_nets_of_two_loads AS (
    WITH registered AS (
        SELECT lot, file_date = report_date AS in_last FROM product_lines, file_span
        QUALIFY row_number() OVER (PARTITION BY lot, file_date = report_date ORDER BY src_seq) = 1
            AND expiry IS NOT NULL AND product_id IS NOT NULL)
    SELECT * FROM lot_nets n
    WHERE is_last IS NOT NULL AND (
        lot_code IN (SELECT source_key FROM lot_links)
        OR EXISTS (SELECT 1 FROM registered r WHERE r.lot = n.lot_code AND (n.is_last OR NOT r.in_last))))

own_snapshots AS (SELECT * FROM stored_snapshots WHERE facility_id = 9999)

openings AS (
    SELECT product_id, max(as_at_date) AS opening_date, arg_max(qty, as_at_date) AS opening_qty
    FROM own_snapshots GROUP BY ALL)

movements AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day, nordic_item_number NULLS LAST, src_seq)
        AS position
    FROM staged_products WHERE flow = 'CSTK' AND day IS NOT NULL AND product_id IS NOT NULL AND qty <> 0)

-- The stored snapshots as they are (not purged), and without those of the feed (purged).
starting_snapshots AS (
    SELECT false AS purged, * FROM stored_snapshots
    UNION ALL SELECT true, * FROM stored_snapshots WHERE source_system IS DISTINCT FROM 'FEED')

-- The balance that the stock load computes after each movement, from either start.
movement_balances AS (
    SELECT purged, src_seq, product_id, day, position, qty, coalesce(day < since, false) AS backdated,
        (coalesce(base, 0) + if(day < since, qty,
            sum(if(day < since, 0, qty)) OVER (PARTITION BY purged, product_id ORDER BY position)))::DECIMAL(18,3)
                AS balance
    FROM (SELECT * FROM movements, (VALUES (false), (true)) starts(purged))
    LEFT JOIN (
        SELECT purged, product_id, max(as_at_date) AS since, arg_max(qty, as_at_date) AS base
        FROM starting_snapshots WHERE facility_id = 9999 GROUP BY ALL) USING (purged, product_id))

closing_balances AS (
    SELECT purged, 9999::BIGINT AS facility_id, product_id, day AS as_at_date, arg_max(balance, position) AS balance
    FROM movement_balances GROUP BY ALL)

loaded_snapshots AS (
    SELECT purged, balance IS NOT NULL AS written, facility_id, product_id, as_at_date,
        product_stock_id AS stored_stock_id, coalesce(balance, qty) AS qty,
        if(product_stock_id IS NULL, 'A', status) AS status,
        if(product_stock_id IS NULL, 'Unknown', location) AS location,
        if(product_stock_id IS NULL, 'FEED', source_system) AS source_system
    FROM starting_snapshots FULL JOIN closing_balances USING (purged, facility_id, product_id, as_at_date))

-- The true balance of each stocked product on each day of the span, and on each day with a movement.
true_balances AS (
    WITH moved AS (SELECT product_id, day, sum(qty) AS qty FROM movements GROUP BY ALL),
    days AS (
        SELECT product_id, day FROM moved
        UNION SELECT product_id, unnest(generate_series(first_date, report_date, INTERVAL 1 DAY))::DATE
        FROM (SELECT product_id FROM moved UNION SELECT product_id FROM own_snapshots), file_span)
    SELECT d.product_id, d.day,
        (coalesce(s.qty, 0) + coalesce((
            SELECT sum(m.qty) FROM moved m
            WHERE m.product_id = d.product_id AND m.day <= d.day AND m.day >= coalesce(s.as_at_date, m.day)), 0)
        )::DECIMAL(18,3) AS balance
    FROM days d ASOF LEFT JOIN own_snapshots s ON s.product_id = d.product_id AND d.day >= s.as_at_date)

consignment_lines AS (
    SELECT s.*, k.currency_id, distributor_id, distributor_address_id,
        coalesce(trim(transaction_date, ' '), '') <> '' AND trimmed_day IS NULL AS bad_date,
        CASE WHEN bad_date THEN 'E' WHEN distributor_id IS NULL THEN 'H' ELSE 'OK' END AS order_status,
        CASE WHEN bad_date THEN 'E' WHEN distributor_id IS NULL OR distributor_address_id IS NULL THEN 'H'
            ELSE 'OK' END AS shipment_status,
        CASE WHEN qty IS NULL THEN 'E' WHEN order_status <> 'OK' OR shipment_status <> 'OK' OR product_id IS NULL
            THEN 'H'
            ELSE 'OK' END AS line_status
    FROM staged_products s JOIN line_dimensions k USING (src_seq), site
    WHERE flow = 'CSAL')

-- Every reject of a load, with the keys that a held one misses, in order.
load_rejects AS (
    WITH faults(reject_table, src_seq, reject_status, targets, item_key, org_key) AS (
        SELECT 'LOT_REJECT', src_seq, outcome, ['PRODUCT'], item_key, NULL FROM lot_outcomes
        UNION ALL
        SELECT 'PRODUCT_STOCK_REJECT', src_seq, CASE WHEN day IS NULL THEN 'E' WHEN product_id IS NULL THEN 'H' END,
            ['PRODUCT'], item_key, NULL
        FROM staged_products WHERE flow = 'CSTK' AND qty <> 0
        UNION ALL
        SELECT 'SALES_FACT_REJECT', src_seq, 'H', if(has_customer, [], ['ORG']) || if(has_group, [], ['PRODUCT_GROUP']),
            item_key, customer_key
        FROM waiting_lines WHERE period_id IS NOT NULL
        UNION ALL
        SELECT 'CUST_ORDER_REJECT', src_seq, order_status, ['ORG'], item_key, 'Distributor' FROM consignment_lines
        UNION ALL
        SELECT 'SHIPMENT_REJECT', src_seq, shipment_status, [if(distributor_id IS NULL, 'ORG', 'ORG_ADDRESS')],
            item_key, 'Distributor'
        FROM consignment_lines
        UNION ALL
        SELECT 'ORDER_LINE_REJECT', src_seq, line_status,
            [CASE WHEN order_status <> 'OK' THEN 'CUST_ORDER' WHEN distributor_address_id IS NULL THEN 'ORG_ADDRESS'
                ELSE 'PRODUCT' END], item_key, 'Distributor'
        FROM consignment_lines
        UNION ALL
        SELECT 'SHIPMENT_LINE_REJECT', src_seq, line_status,
            ['ORDER_LINE', if(product_id IS NULL, 'PRODUCT', 'SHIPMENT')],
            item_key, NULL
        FROM consignment_lines)
    SELECT reject_table, src_seq, reject_status,
        [{'target': t, 'key': CASE WHEN t LIKE 'PRODUCT%' THEN item_key WHEN t LIKE 'ORG%' THEN org_key END}
            FOR t IN targets IF reject_status = 'H'] AS misses
    FROM faults WHERE reject_status IN ('E', 'H'))

reject_texts AS (
    SELECT *, nullif(array_to_string([concat(m.target, ':', m.key) FOR m IN misses], ', '), '') AS missing,
        CASE WHEN reject_status = 'E' THEN 'Missing mandatory data'
            WHEN reject_table = 'LOT_REJECT' THEN concat('Missing FKs PRODUCT:', ' ' || misses[1].key)
            ELSE 'Missing FKs ' || repeat(' ', len(misses))
                || array_to_string([concat(m.target, ':', m.key) FOR m IN misses], '') END AS message
    FROM load_rejects)

hold_requests AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM stored_holds h WHERE h.log_table = r.log_table AND h.target_table = r.target_table
            AND h.source_key IS NOT DISTINCT FROM r.source_key) AS is_new
    FROM (
        SELECT reject_table AS log_table, m.target AS target_table, m.key AS source_key, count(*) AS rejects
        FROM (SELECT reject_table, unnest(misses) AS m FROM load_rejects) GROUP BY ALL) r)

-- Each directory entry with the organisation that the exact rule suggests for it.
directory_suggestions AS (
    SELECT *, (
        SELECT if(count(*) = 1, min(o.org_id), NULL) FROM org_rows o JOIN address_rows a USING (org_id)
        WHERE a.address_type IN ('VISIT', 'MAIN') AND o.brick_area_id = d.brick_area_id AND a.postcode = d.postcode
            AND upper(o.short_name) = d.match_name) AS suggested_org_id
    FROM (
        SELECT customer_key AS directory_key, name, address, city, postcode, lpad(region, 3, '0') AS brick_number,
            upper(nullif(trim(replace(name, 'APOTEKET', ''), ' '), '')) AS match_name,
            (SELECT if(count(*) = 1, min(area_id), NULL) FROM area_rows g
                WHERE area_type = 'BRICK' AND g.brick_number = lpad(region, 3, '0')) AS brick_area_id
        FROM directory_rows) d)

-- The size of each table after a daily load.
loaded_tables AS (
    SELECT table_name, row_count::BIGINT AS row_count, qty::DECIMAL(18,3) AS qty FROM (
        SELECT 'item_price', count(*), NULL FROM price_histories WHERE NOT by_file
        UNION ALL SELECT 'product_stock', count(*), sum(qty) FROM loaded_snapshots WHERE NOT purged
        UNION ALL SELECT 'sales_fact', count(*), sum(qty) FROM sales_facts
        UNION ALL SELECT 'lot', count(*), NULL FROM lot_outcomes WHERE good
        UNION ALL SELECT 'cust_order', count(*), NULL FROM consignment_lines WHERE order_status = 'OK'
        UNION ALL SELECT 'shipment', count(*), NULL FROM consignment_lines WHERE shipment_status = 'OK'
        UNION ALL SELECT 'order_line', count(*), sum(qty) FROM consignment_lines WHERE line_status = 'OK'
        UNION ALL SELECT 'shipment_line', count(*), sum(qty) FROM consignment_lines WHERE line_status = 'OK'
        UNION ALL SELECT 'lot_stock', count(*), sum(qty) FROM loaded_lot_nets
        UNION ALL SELECT 'stock_movement', count(*), sum(qty)
            FROM (SELECT qty FROM movements UNION ALL SELECT qty FROM loaded_lot_nets)
        UNION ALL SELECT 'pending_street_sales', count(*), sum(qty) FROM waiting_lines
        UNION ALL SELECT 'reject_message', count(*), NULL FROM load_rejects
        UNION ALL SELECT 'xref', (SELECT count(*) FROM xref) + (SELECT count(*) FROM lot_outcomes WHERE outcome = 'new')
            + (SELECT count(*) FROM hold_requests WHERE is_new), NULL
        UNION ALL SELECT 'steward_worklist', count(*), NULL
            FROM (
                SELECT source_key FROM stored_holds WHERE target_table = 'ORG'
                UNION ALL SELECT source_key FROM hold_requests WHERE is_new AND target_table = 'ORG')
            LEFT JOIN directory_rows ON customer_key = lpad(source_key, 8, '0')
    ) sizes(table_name, row_count, qty))

-- The size of each table after a daily load, and after either kind of purge.
purged_tables AS (
    SELECT keep_sales, table_name, row_count AS rows_before,
        CASE table_name
            WHEN 'item_price' THEN (SELECT count(*) FROM stored_prices WHERE source_system IS DISTINCT FROM 'FEED')
            WHEN 'product_stock' THEN (SELECT count(*) FROM starting_snapshots WHERE purged)
            WHEN 'stock_movement' THEN (
                SELECT count(*) FROM movements m JOIN own_snapshots s ON s.product_id = m.product_id
                    AND s.as_at_date = m.day
                WHERE s.source_system IS DISTINCT FROM 'FEED')
            WHEN 'reject_message' THEN (SELECT count(*) FROM load_rejects WHERE keep_sales
                AND reject_table = 'SALES_FACT_REJECT')
            WHEN 'xref' THEN (SELECT count(*) FROM hold_requests WHERE keep_sales AND is_new
                AND log_table = 'SALES_FACT_REJECT')
                + (SELECT count(*) FROM xref_rows WHERE NOT coalesce(source_system = 'FEED' AND (target_table = 'LOT'
                    OR if(keep_sales, log_table <> 'SALES_FACT_REJECT',
                        log_table IS NOT NULL OR target_table = 'ORG' AND hold_flag = 'L')), false))
            WHEN 'sales_fact' THEN if(keep_sales, row_count, 0)
            WHEN 'pending_street_sales' THEN row_count
            WHEN 'steward_worklist' THEN row_count
            ELSE 0 END AS rows_after
    FROM loaded_tables, (VALUES (false), (true)) purges(keep_sales))

-- The given rows, and whether a full purge deletes them.
purge_verdicts AS (
    SELECT 'xref' AS table_name, xref_id AS row_id, source_system, hold_flag AS state,
        coalesce(source_system = 'FEED'
            AND (log_table IS NOT NULL OR target_table = 'LOT' OR target_table = 'ORG' AND hold_flag = 'L'), false)
                AS deleted
    FROM xref_rows
    UNION ALL SELECT 'item_price', price_id, source_system, status, source_system IS NOT DISTINCT FROM 'FEED'
    FROM stored_prices
    UNION ALL SELECT 'product_stock', product_stock_id, source_system, status, source_system IS NOT DISTINCT FROM 'FEED'
    FROM stored_snapshots)

-- Each snapshot with its quantity after a load of the earlier files, and after a further load of the last file.
snapshots_of_two_loads AS (
    WITH moved AS (
        SELECT file_date = report_date AS is_last, 9999::BIGINT AS facility_id, product_id, day AS as_at_date,
            sum(qty) AS day_qty, arg_max(qty, position) AS last_qty
        FROM movements, file_span GROUP BY ALL),
    after_first AS (
        SELECT facility_id, product_id, as_at_date, product_stock_id AS stored_stock_id, source_system,
            coalesce(balance, qty)::DECIMAL(18,3) AS first_qty
        FROM stored_snapshots FULL JOIN (
            SELECT facility_id, product_id, as_at_date, coalesce(opening_qty, 0) + if(as_at_date < opening_date,
                last_qty, sum(if(as_at_date < opening_date, 0, day_qty)) OVER days) AS balance
            FROM moved LEFT JOIN openings USING (product_id) WHERE NOT is_last
            WINDOW days AS (PARTITION BY product_id ORDER BY as_at_date)) USING (facility_id, product_id, as_at_date))
    SELECT facility_id, product_id, as_at_date, stored_stock_id, first_qty,
        coalesce(balance, first_qty)::DECIMAL(18,3) AS second_qty,
        if(stored_stock_id IS NULL, 'FEED', source_system) AS source_system
    FROM after_first FULL JOIN (
        SELECT facility_id, product_id, as_at_date, coalesce(base, 0)
            + if(as_at_date < since, last_qty, sum(if(as_at_date < since, 0, day_qty)) OVER days) AS balance
        FROM moved LEFT JOIN (
            SELECT facility_id, product_id, max(as_at_date) AS since, arg_max(first_qty, as_at_date) AS base
            FROM after_first GROUP BY ALL) USING (facility_id, product_id)
        WHERE is_last
        WINDOW days AS (PARTITION BY product_id ORDER BY as_at_date)) USING (facility_id, product_id, as_at_date))

-- The organisations that shared source keys tie together.
org_clusters AS (
    WITH RECURSIVE named AS (
        SELECT source_system, source_key, target_id FROM xref_rows WHERE target_table = 'ORG' AND hold_flag IN ('V', 'L')),
    ties AS (
        SELECT DISTINCT a.target_id AS org_id, b.target_id AS other_id
        FROM named a JOIN named b USING (source_system, source_key) WHERE a.target_id <> b.target_id),
    reachable(org_id, other_id) AS (
        SELECT * FROM ties
        UNION SELECT r.org_id, t.other_id FROM reachable r JOIN ties t ON t.org_id = r.other_id)
    SELECT org_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY org_id)

-- The deliveries that begin with a header and end with a footer.
whole_deliveries AS (
    SELECT file_date, delivery_no FROM delivery_line GROUP BY ALL
    HAVING first(text ORDER BY line_id) LIKE 'HDR,%' AND last(text ORDER BY line_id) LIKE 'END,%')

-- Their data lines with typed fields, and their damaged lines.
delivered_rows AS (
    WITH split AS (
        SELECT file_date, delivery_no, text,
            row_number() OVER (PARTITION BY file_date, delivery_no ORDER BY line_id) AS line_number,
            [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
                FOR raw IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
        FROM delivery_line JOIN whole_deliveries USING (file_date, delivery_no)),
    judged AS (
        SELECT *, regexp_full_match(text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){41}')
            AND [n FOR n IN [f[5], f[8]]
                IF NOT regexp_full_match(n, '-?[0-9]+') OR n <> '' AND try_cast(n AS BIGINT) IS NULL] = []
            AND regexp_full_match(f[32], '-?0*[0-9]{1,15}([.][0-9]{1,3}0*)?') IS NOT false
            AND [n FOR n IN [f[34], f[35], f[36], f[37], f[39], f[40]]
                IF NOT regexp_full_match(n, '-?0*[0-9]{1,14}([.][0-9]{1,4}0*)?')] = [] AS well_formed
        FROM split WHERE coalesce(text[:4], '') NOT IN ('HDR,', 'END,'))
    SELECT file_date, delivery_no, line_number, if(well_formed, 'landed', 'quarantined') AS status,
        f[1] AS start_tag, f[2] AS transaction_date, f[3] AS principal_number, f[4] AS item_number,
        f[5]::BIGINT AS nordic_item_number, f[6] AS principal_item_number, f[7] AS ean_code,
        f[8]::BIGINT AS customer_number_1, f[9] AS georeg_1, f[10] AS subgeoreg_1, f[11] AS country_1,
        f[12] AS customer_number_2, f[13] AS georeg_2, f[14] AS subgeoreg_2, f[15] AS country_2, f[16] AS warehouse,
        f[17] AS transaction_type, f[18] AS simplified_document_type, f[19] AS document_type, f[20] AS reason_code,
        f[21] AS return_reason, f[22] AS order_date, f[23] AS order_number, f[24] AS order_line,
        f[25] AS customer_order_number, f[26] AS principals_order_number, f[27] AS currency, f[28] AS owner, f[29] AS lot,
        f[30] AS expiry_date, f[31] AS lot_status, f[32]::DECIMAL(18,3) AS qty, f[33] AS backorder_date,
        f[34]::DECIMAL(18,4) AS gross_value, f[35]::DECIMAL(18,4) AS discount, f[36]::DECIMAL(18,4) AS net_value,
        f[37]::DECIMAL(18,4) AS vat_value, f[38] AS vat_percentage, f[39]::DECIMAL(18,4) AS list_price_purchase,
        f[40]::DECIMAL(18,4) AS list_price_sales, f[41] AS product_class
    FROM (SELECT * REPLACE (if(well_formed, f, NULL) AS f) FROM judged) WHERE coalesce(f[1], 'TMR') = 'TMR')
