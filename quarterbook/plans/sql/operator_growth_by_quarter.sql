WITH totals AS (
    SELECT registro_ans, {{quarter: trimestre}} AS quarter_start, sum(valor_despesas)::DECIMAL(25, 2) AS total
    FROM despesas
    WHERE registro_ans IS NOT NULL AND trimestre IS NOT NULL AND valor_despesas IS NOT NULL
    GROUP BY 1, 2
)
SELECT now.*, previous.total AS previous_total, year_ago.total AS year_ago_total,
       {{ratio: 100 * (now.total - previous.total) | previous.total}} AS quarter_growth_pct,
       {{ratio: 100 * (now.total - year_ago.total) | year_ago.total}} AS year_growth_pct
FROM totals now
LEFT JOIN totals previous
  ON previous.registro_ans = now.registro_ans AND previous.quarter_start = now.quarter_start - INTERVAL 3 MONTH
LEFT JOIN totals year_ago
  ON year_ago.registro_ans = now.registro_ans AND year_ago.quarter_start = now.quarter_start - INTERVAL 1 YEAR
