-- The rows of `forecast_operator_expenses`, without the forecast.
WITH totals AS {{operator_growth_by_quarter}}
SELECT registro_ans, target, max(total) FILTER (quarter_start = target) AS actual_total,
       max(total) FILTER (quarter_start = target - INTERVAL 1 YEAR) AS year_ago_total
FROM totals, (SELECT max(quarter_start) AS target FROM totals)
GROUP BY registro_ans, target
HAVING bool_or(quarter_start = target - INTERVAL 3 MONTH)
