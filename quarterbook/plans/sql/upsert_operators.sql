WITH firsts AS (
    SELECT registro_ans, {{stored_tax_id: cnpj}} AS cnpj, razao_social,
           coalesce(modalidade, 'DESCONHECIDO') AS modalidade, coalesce(uf, 'DESCONHECIDO') AS uf
    FROM {{keyed_registry}}
    WHERE registro_ans > 0
    QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY row_no) = 1
), changes AS (
    FROM firsts WHERE cnpj IS NOT NULL EXCEPT FROM operadoras
)
SELECT *, CASE WHEN registro_ans IN (SELECT registro_ans FROM operadoras) THEN 'UPDATED' ELSE 'INSERTED' END AS outcome
FROM changes
UNION ALL
SELECT *, 'UNCHANGED' FROM operadoras ANTI JOIN changes USING (registro_ans)
