WITH totals AS (
    SELECT *, sum(total) OVER (PARTITION BY uf, trimestre) AS state_total
    FROM {{period_totals}} JOIN operadoras USING (registro_ans)
    WHERE trimestre IS NOT NULL AND total IS NOT NULL
)
SELECT uf, trimestre, row_number() OVER (PARTITION BY uf, trimestre ORDER BY total DESC, registro_ans)::INT AS position,
       registro_ans, razao_social, total, {{ratio: 100 * total | state_total}} AS share_pct
FROM totals
QUALIFY position <= 5
