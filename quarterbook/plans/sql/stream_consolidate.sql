SELECT DISTINCT registro_ans, conta, descricao, valor_despesas, trimestre_text, trimestre, year(trimestre)::INT AS ano
FROM {{dated_staged_lines}}
WHERE valor_despesas IS DISTINCT FROM 0
