SELECT * EXCLUDE (written) FROM {{enriched_lines}}
