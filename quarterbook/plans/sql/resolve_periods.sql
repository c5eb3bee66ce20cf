WITH spellings AS (
    SELECT archive_path, member_name, dt_fim_exercicio, count(*) AS line_count,
           count(dt_fim_exercicio) OVER (PARTITION BY archive_path, member_name) > 0 AS has_dates
    FROM ledger_lines
    GROUP BY archive_path, member_name, dt_fim_exercicio
), texts AS (
    SELECT *, CASE WHEN has_dates THEN dt_fim_exercicio ELSE {{path_period: archive_path}} END AS written
    FROM spellings
)
SELECT archive_path, member_name, dt_fim_exercicio,
       CASE WHEN has_dates THEN 'COLUMN' WHEN written IS NOT NULL THEN 'PATH' ELSE 'NONE' END AS origin,
       {{date: written}} AS trimestre, year(trimestre)::INT AS ano, quarter(trimestre)::INT AS quarter_no, line_count
FROM texts
