WITH missed AS (
    SELECT cnpj, {{digits: cnpj}} AS digits, count(DISTINCT request_id) AS request_count
    FROM api_requests ANTI JOIN operadoras USING (cnpj)
    WHERE endpoint IN ('detail', 'history')
    GROUP BY cnpj
)
SELECT missed.cnpj, operadoras.cnpj AS stored_cnpj, min(registro_ans) AS registro_ans, request_count
FROM missed JOIN operadoras ON operadoras.cnpj = coalesce({{stored_tax_id: missed.cnpj}}, {{stored_tax_id: digits}})
GROUP BY ALL
