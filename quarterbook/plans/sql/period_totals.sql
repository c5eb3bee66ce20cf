-- Building block: each operator's total per distinct date.
SELECT registro_ans, trimestre, sum(valor_despesas)::DECIMAL(25, 2) AS total
FROM despesas
GROUP BY registro_ans, trimestre
