SELECT trimestre, razao_social IS NOT NULL AS in_summary,
       coalesce(registro_ans IN (SELECT registro_ans FROM {{load_operators}}), false) AS in_fact,
       count(*) AS line_count, count(DISTINCT registro_ans) AS operator_count,
       coalesce(sum(valor_despesas), 0)::DECIMAL(25, 2) AS total
FROM {{enriched_lines}}
GROUP BY 1, 2, 3
