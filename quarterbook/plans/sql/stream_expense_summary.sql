WITH named_lines AS (
    SELECT razao_social, coalesce(uf, 'DESCONHECIDO') AS uf, valor_despesas
    FROM despesas JOIN operadoras USING (registro_ans)
)
SELECT * EXCLUDE (line_count) FROM {{summary_of_named_lines}}
