WITH incoming AS (
    SELECT registro_ans, {{quarter: trimestre}} AS quarter_start, count(*) AS line_count,
           sum(valor_despesas)::DECIMAL(25, 2) AS total
    FROM {{consolidate_quarters}} SEMI JOIN operadoras USING (registro_ans)
    WHERE trimestre IS NOT NULL
    GROUP BY 1, 2
), held AS (
    SELECT registro_ans, {{quarter: trimestre}} AS quarter_start, count(*) AS line_count,
           sum(valor_despesas)::DECIMAL(25, 2) AS total
    FROM despesas
    GROUP BY 1, 2
)
SELECT registro_ans, quarter_start, CASE WHEN held.line_count IS NULL THEN 'ADDED' ELSE 'REPLACED' END AS outcome,
       incoming.line_count, incoming.total
FROM incoming LEFT JOIN held USING (registro_ans, quarter_start)
UNION ALL
SELECT registro_ans, quarter_start, 'KEPT', line_count, total
FROM held ANTI JOIN incoming USING (registro_ans, quarter_start)
