WITH balances AS (
    SELECT registro_ans, conta, {{quarter: trimestre}} AS quarter_start, sum(valor_despesas)::DECIMAL(25, 2) AS balance
    FROM despesas
    WHERE conta LIKE '4%' AND registro_ans IS NOT NULL AND trimestre IS NOT NULL AND valor_despesas IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT now.*,
       CASE WHEN month(now.quarter_start) = 1 THEN now.balance
            ELSE now.balance - previous.balance END::DECIMAL(25, 2) AS flow
FROM balances now
LEFT JOIN balances previous
  ON previous.registro_ans = now.registro_ans AND previous.conta = now.conta
 AND previous.quarter_start = now.quarter_start - INTERVAL 3 MONTH
