WITH compared AS (
    SELECT *, sum(total) OVER period AS period_sum, count(total) OVER period AS reporting,
           coalesce(total * reporting > period_sum, false) AS above_mean
    FROM {{period_totals}}
    WINDOW period AS (PARTITION BY trimestre)
)
SELECT registro_ans, trimestre, total, {{ratio: period_sum | reporting}} AS period_mean, above_mean,
       count(*) FILTER (above_mean) OVER (PARTITION BY registro_ans) AS periods_above
FROM compared
