WITH named_lines AS (
    SELECT razao_social, coalesce(uf, 'DESCONHECIDO') AS uf, valor_despesas
    FROM (SELECT DISTINCT registro_ans, conta, descricao, valor_despesas, trimestre FROM {{extract_expenses}})
    JOIN {{keyed_registry}} USING (registro_ans)
    WHERE valor_despesas IS DISTINCT FROM 0
)
FROM {{summary_of_named_lines}}
