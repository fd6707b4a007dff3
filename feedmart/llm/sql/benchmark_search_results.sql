WITH texts AS (
    SELECT true AS is_item, item_id AS id, row_number() OVER () AS row_id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, row_number() OVER (), text FROM documents
), occurrences AS (
    SELECT is_item, id, row_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT is_item, id, row_id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_id) AS all_documents, sum(tf) AS all_terms FROM counts WHERE NOT is_item
), postings AS (
    SELECT id, row_id, term, tf,
        floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        100 - 75 + (75 * sum(tf) OVER (PARTITION BY row_id) * all_documents) // all_terms AS norm
    FROM counts, corpus WHERE NOT is_item
), scores AS (
    SELECT i.id AS item_id, i.row_id AS item_row, p.id AS doc_id, p.row_id,
        sum(i.tf * p.weight * ((1000000000 * p.tf) // (1000 * p.tf + 8 * p.norm)))::BIGINT AS score
    FROM counts i JOIN postings p USING (term) WHERE i.is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_row ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
