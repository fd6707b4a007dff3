SELECT xref_id, source_key, name, address, city, postcode, lpad(region, 3, '0') AS brick_number, 'N' AS reviewed
FROM stored_holds LEFT JOIN directory_rows ON customer_key = lpad(source_key, 8, '0') WHERE target_table = 'ORG'
