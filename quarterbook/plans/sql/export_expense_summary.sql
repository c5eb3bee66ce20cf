WITH named_lines AS {{enriched_lines}}
SELECT row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS position, * EXCLUDE (line_count)
FROM {{summary_of_named_lines}}
