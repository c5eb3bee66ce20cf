-- Each hand-off turns empty text into null. For a line's own fields, doing so after enrichment comes to the same.
WITH named_lines AS (
    SELECT * REPLACE (
        nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social, nullif(uf, '') AS uf,
        nullif(conta, '') AS conta
    )
    FROM {{enriched_lines}}
), operators AS (
    SELECT registro_ans, {{stored_tax_id: cnpj}} AS cnpj, razao_social, uf
    FROM named_lines
    QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY row_no, registry_row_no) = 1
), accounts AS (
    SELECT registro_ans, conta, count(*) AS line_count, sum(named_lines.valor_despesas)::DECIMAL(25, 2) AS total,
           count(DISTINCT row_no) FILTER (status_validacao <> 'VALIDO') AS invalid_lines
    FROM named_lines JOIN {{validate_expenses}} USING (row_no)
    GROUP BY registro_ans, conta
)
SELECT registro_ans, conta, cnpj, razao_social, uf, accounts.line_count, total, invalid_lines, total_despesas
FROM accounts JOIN operators USING (registro_ans) LEFT JOIN {{summary_of_named_lines}} USING (razao_social, uf)
WHERE registro_ans > 0 AND cnpj IS NOT NULL
