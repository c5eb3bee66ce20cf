SELECT registro_ans, conta, trimestre, count(DISTINCT valor_despesas) AS versions,
       first(valor_despesas ORDER BY staged_at, file_name, valor_despesas) AS first_amount,
       last(valor_despesas ORDER BY staged_at, file_name, valor_despesas) AS last_amount,
       (sum(DISTINCT valor_despesas) - last_amount)::DECIMAL(25, 2) AS overcount
FROM {{dated_staged_lines}}
WHERE registro_ans IS NOT NULL AND conta IS NOT NULL AND trimestre IS NOT NULL AND valor_despesas IS NOT NULL
GROUP BY registro_ans, conta, trimestre
HAVING versions > 1
