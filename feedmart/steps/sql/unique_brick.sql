SELECT directory_key, brick_number, brick_area_id FROM directory_suggestions
