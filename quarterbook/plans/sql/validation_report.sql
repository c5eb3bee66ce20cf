SELECT uf, trimestre, status_validacao, count(*) AS line_count, count(DISTINCT registro_ans) AS operator_count,
       sum(valor_despesas)::DECIMAL(25, 2) AS total
FROM {{tagged_lines}}
GROUP BY uf, trimestre, status_validacao
