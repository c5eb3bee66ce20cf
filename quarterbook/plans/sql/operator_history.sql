WITH subjects AS (
    SELECT cnpj, min(registro_ans) AS registro_ans
    FROM (SELECT DISTINCT cnpj FROM api_requests WHERE endpoint = 'history' AND cnpj IS NOT NULL)
    LEFT JOIN operadoras USING (cnpj)
    GROUP BY cnpj
)
SELECT cnpj, registro_ans, id,
       CASE WHEN id IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY cnpj ORDER BY ano DESC NULLS FIRST, trimestre DESC NULLS FIRST)
       END::INT AS period_rank,
       ano, trimestre, conta, descricao, valor_despesas
FROM subjects LEFT JOIN despesas USING (registro_ans)
