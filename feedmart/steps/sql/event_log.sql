WITH runs AS (
    SELECT flows[place + 1] AS flow, first_batch_id + place AS batch_id, place >= 6 AS is_last, place = 8 AS failed
    FROM next_batch, range(13) places(place), (VALUES (
        ['CIFP', 'LOT', 'CSTK', 'CSAL', 'SSAL', 'STW', 'CIFP', 'LOT', 'CSTK', 'CSTK', 'CSAL', 'SSAL', 'STW'])) t(flows)),
moves AS (
    SELECT *, file_date = report_date AS is_last,
        row_number() OVER (PARTITION BY product_id ORDER BY file_date = report_date, position) AS of_product,
        row_number() OVER (PARTITION BY product_id, day ORDER BY file_date = report_date, position) AS of_day
    FROM movements, file_span),
line_events (flow, is_last, kind, src_seq, severity, message) AS (
    SELECT flow, file_date = report_date, 'translation', src_seq, 'W',
        concat('No Translation for: ', document_type, owner, reason_code)
    FROM translated_lines, file_span WHERE NOT translated
    UNION ALL SELECT 'CSTK', is_last, 'opening', src_seq, 'W', concat(item_key, ' :Initial stock value assumed 0')
    FROM moves WHERE of_product = 1 AND product_id NOT IN (SELECT product_id FROM own_snapshots)
    UNION ALL SELECT 'CSTK', is_last, 'update', src_seq, 'I', 'Updated row' FROM moves m
    WHERE of_day > 1 OR EXISTS (SELECT 1 FROM own_snapshots s WHERE s.product_id = m.product_id AND s.as_at_date = m.day)
    UNION ALL SELECT 'CSTK', true, 'lot_update', arg_max(src_seq, is_last::INT), 'I', 'Updated row'
    FROM lot_nets_of_two_loads GROUP BY lot_code, as_at_date HAVING count(*) = 2
    UNION ALL SELECT 'SSAL', true, 'discarded', src_seq, 'W', 'Pending line replaced by a later file'
    FROM waiting_lines, file_span WHERE file_date < report_date)
SELECT flow, kind, src_seq, severity, message, 'FEED' AS source_system, batch_id
FROM line_events JOIN runs USING (flow, is_last) WHERE NOT failed
UNION ALL SELECT flow, 'run', NULL, 'I', 'Started', 'FEED', batch_id FROM runs
UNION ALL SELECT flow, 'run', NULL, if(failed, 'E', 'I'),
    if(failed, 'Failed: The stock flow was stopped after writing its lot nets', 'Finished'), 'FEED', batch_id FROM runs
