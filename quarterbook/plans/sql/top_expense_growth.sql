WITH totals AS {{period_totals}},
growth AS (
    SELECT registro_ans, razao_social, opening.total AS despesa_inicial, closing.total AS despesa_final,
           {{ratio: 100 * (closing.total - opening.total) | opening.total}} AS crescimento_pct
    FROM totals opening JOIN totals closing USING (registro_ans) JOIN operadoras USING (registro_ans)
    WHERE opening.trimestre = (SELECT min(trimestre) FROM despesas)
      AND closing.trimestre = (SELECT max(trimestre) FROM despesas)
      AND opening.total IS DISTINCT FROM 0
)
SELECT row_number() OVER (ORDER BY crescimento_pct DESC NULLS FIRST, registro_ans)::INT AS position, *
FROM growth
QUALIFY position <= 5
