WITH used AS (
    SELECT flow, document_type, owner, reason_code, count(*) AS lines, sum(qty)::DECIMAL(18,3) AS raw_qty,
        min(file_date) AS first_file_date, max(file_date) AS last_file_date
    FROM routed_lines GROUP BY ALL)
SELECT flow, document_type, owner, reason_code,
    CASE WHEN rules = 0 THEN 'missing' WHEN variants > 1 THEN 'conflict' WHEN stated = 0 THEN 'null_multiplier' END
        AS problem,
    rules, lines, raw_qty, first_file_date, last_file_date
FROM used u, LATERAL (
    SELECT count(*) AS rules, count(DISTINCT coalesce(factor::VARCHAR, 'null')) AS variants, count(factor) AS stated
    FROM (
        SELECT CASE u.flow WHEN 'CSTK' THEN stock_mult WHEN 'SSAL' THEN street_mult ELSE consign_mult END AS factor
        FROM translation_rows t
        WHERE t.doc_type = u.document_type AND t.owner = u.owner AND t.reason_code IS NOT DISTINCT FROM u.reason_code))
WHERE problem IS NOT NULL
