SELECT registro_ans, row_no, cnpj, razao_social, modalidade, uf, cnpj_valid,
       count(*) OVER (PARTITION BY registro_ans) AS rows_for_key
FROM (SELECT *, {{verdict: digits}} = 'VALID' AS cnpj_valid FROM {{keyed_registry}})
WHERE registro_ans IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY cnpj_valid DESC, row_no) = 1
