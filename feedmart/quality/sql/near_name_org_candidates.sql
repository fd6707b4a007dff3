WITH entries AS (
    SELECT source_key, nullif(replace(postcode, ' ', ''), '') AS place,
        nullif(trim(replace(upper(name), 'APOTEKET', ''), ' '), '') AS listed_name
    FROM stored_holds JOIN directory_rows ON customer_key = lpad(source_key, 8, '0') WHERE target_table = 'ORG'),
premises AS (
    SELECT org_id, replace(postcode, ' ', '') AS place,
        nullif(trim(replace(upper(short_name), 'APOTEKET', ''), ' '), '') AS org_name
    FROM org_rows JOIN address_rows USING (org_id) WHERE address_type IN ('VISIT', 'MAIN')),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
pairs AS (
    SELECT source_key, org_id, list_distinct(split(listed_name || org_name, '')) AS letters,
        levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN split(listed_name, '')], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN split(org_name, '')], '')) AS edits
    FROM entries JOIN premises USING (place) WHERE listed_name IS NOT NULL AND org_name IS NOT NULL)
SELECT source_key, org_id, min(edits)::INT AS distance,
    (row_number() OVER (PARTITION BY source_key ORDER BY min(edits), org_id))::INT AS position
FROM pairs WHERE edits <= 2 GROUP BY source_key, org_id
QUALIFY position <= 3
