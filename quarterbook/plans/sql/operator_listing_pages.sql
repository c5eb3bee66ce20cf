WITH paged AS (
    SELECT operadoras AS entry, registro_ans, (row_number() OVER (ORDER BY registro_ans) + 9) // 10 AS page_no,
           count(*) OVER () AS total
    FROM operadoras
    WHERE cnpj <> ''
)
SELECT page_no, count(*)::INT AS row_count, min(registro_ans) AS first_key, max(registro_ans) AS last_key, total,
       (total + 9) // 10 AS page_count,
       to_json({'data': list(entry ORDER BY registro_ans), 'page': page_no, 'limit': 10, 'total': total})::VARCHAR
           AS document
FROM paged
GROUP BY page_no, total
