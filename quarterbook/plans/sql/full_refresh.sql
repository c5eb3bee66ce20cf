WITH extracted AS {{extract_archives}},
consolidated_lines AS MATERIALIZED {{consolidated_archives}},
registry_rows AS {{load_registry}},
periods AS (
    SELECT registro_ans, trimestre, count(*) AS line_count, sum(valor_despesas)::DECIMAL(25, 2) AS total
    FROM {{reload_serving_tables}}
    GROUP BY registro_ans, trimestre
)
SELECT registro_ans, cnpj, razao_social, modalidade, uf, trimestre, line_count, total, total_despesas, media_trimestral
FROM periods
JOIN {{load_operators}} USING (registro_ans)
LEFT JOIN {{export_expense_summary}} USING (razao_social, uf)
