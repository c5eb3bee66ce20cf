WITH keys AS (
    SELECT {{key: registro_ans}} AS registro_ans, count(*) AS line_count,
           coalesce(sum({{amount: valor_despesas}}), 0)::DECIMAL(25, 2) AS total
    FROM consolidated_lines
    GROUP BY 1
)
SELECT registro_ans,
       CASE WHEN registro_ans IS NULL THEN 'NO_KEY' WHEN count(row_no) = 0 THEN 'NOT_LISTED'
            WHEN count(row_no) > 1 THEN 'LISTED_TWICE' WHEN count(cnpj) = 0 THEN 'NO_TAX_ID' END AS problem,
       count(row_no) AS registry_matches, line_count, total,
       CASE WHEN count(row_no) > 1 THEN total * (count(row_no) - 1) ELSE 0 END::DECIMAL(25, 2) AS inflated_by
FROM keys LEFT JOIN {{keyed_registry}} USING (registro_ans)
GROUP BY registro_ans, line_count, total
HAVING problem IS NOT NULL
