SELECT id, registro_ans, trimestre, conta, valor_despesas,
       (valor_despesas - avg(valor_despesas) OVER own) / nullif(stddev_samp(valor_despesas) OVER own, 0) AS z_score
FROM despesas
WHERE registro_ans IS NOT NULL AND valor_despesas IS NOT NULL
WINDOW own AS (PARTITION BY registro_ans)
QUALIFY abs(z_score) > 3
