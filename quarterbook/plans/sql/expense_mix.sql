WITH classed AS (
    SELECT registro_ans, trimestre, coalesce(valor_despesas, 0) AS amount,
           CASE WHEN descricao ILIKE '%EVENTO%' THEN 1 WHEN descricao ILIKE '%SINISTRO%' THEN 2
                WHEN descricao ILIKE '%DESPESA%' THEN 3 WHEN descricao ILIKE '%PROVIS%' THEN 4 ELSE 5 END AS kind
    FROM despesas
)
SELECT registro_ans, trimestre,
       sum(if(kind = 1, amount, 0))::DECIMAL(25, 2) AS eventos,
       sum(if(kind = 2, amount, 0))::DECIMAL(25, 2) AS sinistros,
       sum(if(kind = 3, amount, 0))::DECIMAL(25, 2) AS despesas_gerais,
       sum(if(kind = 4, amount, 0))::DECIMAL(25, 2) AS provisoes,
       sum(if(kind = 5, amount, 0))::DECIMAL(25, 2) AS outros,
       sum(amount)::DECIMAL(25, 2) AS total
FROM classed
GROUP BY registro_ans, trimestre
