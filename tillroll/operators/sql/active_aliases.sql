SELECT * FROM alias_map WHERE old_name IS NOT NULL AND new_name IS NOT NULL
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY lower(old_name))
