WITH states AS (
    SELECT uf, sum(valor_despesas)::DECIMAL(25, 2) AS despesas_totais, count(DISTINCT registro_ans) AS qtd_operadoras
    FROM despesas JOIN operadoras USING (registro_ans)
    GROUP BY uf
)
SELECT row_number() OVER (ORDER BY despesas_totais DESC NULLS FIRST, uf NULLS LAST)::INT AS position, *,
       {{ratio: despesas_totais | qtd_operadoras}} AS media_por_operadora
FROM states
QUALIFY position <= 5
