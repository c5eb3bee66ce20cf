WITH fates AS (
    SELECT *, CASE WHEN NOT is_leaf THEN 1 WHEN NOT is_expense THEN 2 WHEN NOT has_dates AND path_period IS NULL THEN 3
                   WHEN unreadable THEN 4 WHEN valor_despesas = 0 THEN 5 ELSE 6 END AS fate
    FROM {{judged_lines}}
)
SELECT archive_path, member_name, count(*) AS lines_in,
       count(*) FILTER (fate = 1) AS parent_lines, count(*) FILTER (fate = 2) AS no_keyword_lines,
       count(*) FILTER (fate = 3) AS no_period_lines, count(*) FILTER (fate = 4) AS unreadable_lines,
       count(*) FILTER (fate = 5) AS zero_lines, count(*) FILTER (fate = 6) AS kept_lines,
       coalesce(sum(valor_despesas) FILTER (fate = 6), 0)::DECIMAL(25, 2) AS kept_total
FROM fates
GROUP BY archive_path, member_name
