SELECT directory_key, name, match_name FROM directory_suggestions
