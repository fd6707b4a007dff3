SELECT xref_id, source_key, name, address, city, postcode, brick_number, suggested_org_id, 'N' AS reviewed
FROM stored_holds LEFT JOIN directory_suggestions ON directory_key = lpad(source_key, 8, '0')
WHERE target_table = 'ORG'
