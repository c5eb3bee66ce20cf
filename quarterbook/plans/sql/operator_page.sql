WITH hits AS (
    SELECT (row_number() OVER (ORDER BY registro_ans) - 10)::INT AS position, *
    FROM operadoras
    WHERE cnpj <> '' AND (contains(lower(razao_social), 'saúde') OR contains(lower(cnpj), 'saúde'))
)
SELECT hits.*, total, (total + 9) // 10 AS page_count
FROM (SELECT count(*) AS total FROM hits) LEFT JOIN hits ON position BETWEEN 1 AND 10
