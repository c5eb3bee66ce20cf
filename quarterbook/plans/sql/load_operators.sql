SELECT registro_ans, stored AS cnpj, razao_social, modalidade, uf
FROM (
    SELECT *, {{stored_tax_id: cnpj}} AS stored
    FROM {{enriched_lines}}
    QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY row_no, registry_row_no) = 1
)
WHERE registro_ans > 0 AND stored IS NOT NULL
