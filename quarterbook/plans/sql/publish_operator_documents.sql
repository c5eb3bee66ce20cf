WITH owners AS (
    SELECT cnpj, min(registro_ans) AS registro_ans FROM operadoras WHERE cnpj <> '' GROUP BY cnpj
), numbered AS (
    SELECT *, count(id) OVER (PARTITION BY registro_ans) AS total,
           row_number() OVER (
               PARTITION BY registro_ans ORDER BY ano DESC NULLS FIRST, trimestre DESC NULLS FIRST, id
           ) AS place,
           struct_pack(ano, trimestre, conta, descricao, valor_despesas) AS line
    FROM owners LEFT JOIN despesas USING (registro_ans)
)
SELECT cnpj, registro_ans, (place + 9) // 10 AS page_no, coalesce(string_agg(id, ',' ORDER BY place), '') AS line_ids,
       to_json({
           'page': page_no, 'limit': 10, 'total': total,
           'data': coalesce(list(line ORDER BY place) FILTER (id IS NOT NULL), [])
       })::VARCHAR AS document
FROM numbered
GROUP BY cnpj, registro_ans, page_no, total
UNION ALL
SELECT cnpj, registro_ans, 0, NULL, to_json(operadoras)::VARCHAR FROM operadoras WHERE cnpj <> ''
