WITH flows(flow) AS (VALUES ('ALL'), ('CIFP'), ('LOT'), ('CSTK'), ('CSAL'), ('SSAL')),
pairs AS (
    SELECT *, lag(delivery_no) OVER (PARTITION BY file_date, flow ORDER BY delivery_no) AS previous_delivery_no
    FROM whole_deliveries, flows QUALIFY previous_delivery_no IS NOT NULL),
routed AS (
    SELECT file_date, delivery_no, line_number, lot,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (file_date, delivery_no, line_number, status))))::VARCHAR AS content,
        document_type IN ('OP', 'O4', 'O1', 'T1', 'TU', 'TP', 'CN', 'SA', 'SG', 'SO', 'TE', 'CO', 'OS', 'S5', 'S8',
            'I1', 'I2', 'IA', 'IE', 'IF', 'IG', 'IH', 'IO') AS is_stock,
        document_type IN ('SO', 'SA', 'SF', 'SG', 'SD', 'CO', 'CR', 'CU', 'TE') AND qty <> 0 AS is_street,
        reason_code = 'I21'
            OR owner = 'P' AND (
                document_type IN ('IF', 'S8', 'SA', 'SO', 'SD', 'SG', 'CO', 'PI', 'IM', 'TA')
                OR document_type IN ('T1', 'TU') AND customer_number_1 BETWEEN 3384 AND 3387
                OR document_type = 'I1' AND reason_code LIKE 'W%'
                OR document_type = 'CR' AND reason_code IN ('R02', 'R03', 'R04', 'R05', 'R11'))
            OR owner = 'T' AND (
                document_type = 'T9' OR document_type IN ('T1', 'T8') AND customer_number_1 BETWEEN 3389 AND 3391)
            AS is_consignment
    FROM delivered_rows WHERE status = 'landed'),
flow_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_date, delivery_no, flow, content) AS copy FROM routed, flows
    WHERE CASE flow WHEN 'ALL' THEN true WHEN 'LOT' THEN length(lot) > 1 WHEN 'CSTK' THEN is_stock
        WHEN 'SSAL' THEN is_street WHEN 'CSAL' THEN is_consignment ELSE is_stock OR is_street OR is_consignment END),
sequences AS (
    SELECT file_date, delivery_no, flow, list(content ORDER BY line_number) AS in_order, list(content || copy) AS bag
    FROM flow_lines GROUP BY ALL)
SELECT p.file_date, p.delivery_no, p.flow, previous_delivery_no,
    coalesce(len(o.bag), 0) AS previous_lines, coalesce(len(n.bag), 0) AS lines,
    lines - coalesce(len(list_intersect(n.bag, o.bag)), 0) AS added, previous_lines - (lines - added) AS removed,
    CASE WHEN n.in_order IS NOT DISTINCT FROM o.in_order THEN 'same' WHEN added + removed = 0 THEN 'reordered'
        ELSE 'changed' END AS verdict
FROM pairs p
LEFT JOIN sequences n ON (n.file_date, n.delivery_no, n.flow) = (p.file_date, p.delivery_no, p.flow)
LEFT JOIN sequences o ON (o.file_date, o.delivery_no, o.flow) = (p.file_date, previous_delivery_no, p.flow)
