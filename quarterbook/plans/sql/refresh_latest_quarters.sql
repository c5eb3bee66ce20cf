WITH extracted AS (FROM {{extract_archives}} SEMI JOIN {{land_latest_quarters}} USING (archive_path)),
consolidated_lines AS MATERIALIZED {{consolidated_archives}},
registry_rows AS {{load_registry}}
FROM {{export_expense_summary}}
