WITH texts AS (
    SELECT *, CASE WHEN count(dt_fim_exercicio) OVER (PARTITION BY archive_path, member_name) > 0 THEN dt_fim_exercicio
                   ELSE {{path_period: archive_path}} END AS period
    FROM {{ledger_values}}
), latest AS (
    SELECT DISTINCT registro_ans, quarter_start, archive_path, member_name, conta, coalesce(valor_despesas, 0) AS amount
    FROM (SELECT *, {{date: period}} AS day, {{quarter: day}} AS quarter_start FROM texts)
    WHERE registro_ans IS NOT NULL AND day IS NOT NULL AND conta <> ''
    QUALIFY (archive_path, member_name) = first_value((archive_path, member_name)) OVER (
        PARTITION BY registro_ans, quarter_start ORDER BY landed_at DESC, archive_path DESC, member_name DESC
    )
), sums AS (
    SELECT registro_ans, quarter_start, archive_path, member_name,
           coalesce(sum(amount) FILTER (conta LIKE '31%'), 0)::DECIMAL(25, 2) AS premiums,
           coalesce(sum(amount) FILTER (conta LIKE '41%'), 0)::DECIMAL(25, 2) AS claims
    FROM latest line
    WHERE NOT EXISTS (
        FROM latest below
        WHERE below.registro_ans = line.registro_ans AND below.quarter_start = line.quarter_start
          AND below.conta <> line.conta AND starts_with(below.conta, line.conta)
    )
    GROUP BY ALL
)
SELECT *, CASE WHEN premiums > 0 THEN {{ratio: claims * 100 | premiums}} END AS claims_pct FROM sums
