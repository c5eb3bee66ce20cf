SELECT registro_ans, trimestre, left(razao_social, 15) || '...' AS label, total,
       CASE WHEN total < 0 THEN '-R$ ' ELSE 'R$ ' END
           || replace(format('{:,}', cents // 100), ',', '.') || format(',{:02d}', cents % 100) AS total_text
FROM (SELECT *, abs(100 * coalesce(total, 0))::BIGINT AS cents FROM {{period_totals}})
JOIN operadoras USING (registro_ans)
