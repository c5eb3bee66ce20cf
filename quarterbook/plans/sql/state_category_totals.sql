WITH lines AS (
    SELECT trimestre, registro_ans, valor_despesas,
           coalesce(uf, 'DESCONHECIDO') AS uf, coalesce(modalidade, 'DESCONHECIDO') AS modalidade
    FROM despesas JOIN operadoras USING (registro_ans)
)
SELECT trimestre,
       CASE WHEN uf IS NOT NULL AND modalidade IS NOT NULL THEN 'STATE_CATEGORY' WHEN uf IS NOT NULL THEN 'STATE'
            WHEN modalidade IS NOT NULL THEN 'CATEGORY' ELSE 'ALL' END AS breakdown,
       uf, modalidade, sum(valor_despesas)::DECIMAL(25, 2) AS total, count(DISTINCT registro_ans) AS operator_count,
       {{ratio: total | operator_count}} AS mean_per_operator
FROM lines
GROUP BY trimestre, CUBE (uf, modalidade)
