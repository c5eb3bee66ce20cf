-- The sorted amounts whose quantiles `approx_amount_quantiles` estimates.
SELECT (coalesce(modalidade, 'DESCONHECIDO'), trimestre) AS category_period,
       list(valor_despesas ORDER BY valor_despesas) AS amounts
FROM despesas JOIN operadoras USING (registro_ans)
WHERE valor_despesas IS NOT NULL
GROUP BY category_period
