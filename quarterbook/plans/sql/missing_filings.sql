WITH filings AS (
    SELECT registro_ans, {{quarter: trimestre}} AS quarter_start FROM despesas WHERE trimestre IS NOT NULL
), span AS (
    SELECT min(quarter_start) AS opening, max(quarter_start) AS closing FROM filings
), due AS (
    SELECT registro_ans, opening, closing,
           unnest(generate_series(opening, closing, INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM operadoras, span
), missed AS (
    SELECT *, date_diff('month', opening, quarter_start)
              - 3 * row_number() OVER (PARTITION BY registro_ans ORDER BY quarter_start) AS gap
    FROM due ANTI JOIN filings USING (registro_ans, quarter_start)
)
SELECT registro_ans, min(quarter_start) AS gap_start, max(quarter_start) AS gap_end, count(*)::INT AS quarters_missing,
       CASE WHEN gap_start = opening AND gap_end = closing THEN 'NEVER' WHEN gap_start = opening THEN 'LEADING'
            WHEN gap_end = closing THEN 'TRAILING' ELSE 'INNER' END AS gap_type
FROM missed
GROUP BY registro_ans, opening, closing, gap
