WITH asked AS (
    SELECT DISTINCT request_id, lower(coalesce(search_term, '')) AS term, coalesce(page_size, 10)::BIGINT AS size,
           (coalesce(page_no, 1)::BIGINT - 1) * size AS skipped, size >= 0 AND skipped >= 0 AS ok
    FROM api_requests
    WHERE endpoint = 'list'
), hits AS (
    SELECT term, list(registro_ans ORDER BY registro_ans) AS keys
    FROM (SELECT DISTINCT term, '%' || term || '%' AS pattern FROM asked), operadoras
    WHERE cnpj <> '' AND (lower(razao_social) LIKE pattern ESCAPE '\' OR lower(cnpj) LIKE pattern ESCAPE '\')
    GROUP BY term
)
SELECT request_id, CASE WHEN ok THEN 'OK' ELSE 'BAD_PAGING' END AS status,
       CASE WHEN ok THEN coalesce(len(keys), 0) END AS total,
       CASE WHEN ok THEN coalesce(array_to_string(keys[skipped + 1:skipped + size], ','), '') END AS page_keys
FROM asked LEFT JOIN hits USING (term)
