SELECT directory_key, name, postcode, brick_number, suggested_org_id FROM directory_suggestions
