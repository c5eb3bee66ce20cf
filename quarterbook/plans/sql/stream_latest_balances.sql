SELECT registro_ans, conta, trimestre, valor_despesas, file_name
FROM {{dated_staged_lines}}
WHERE registro_ans IS NOT NULL AND conta IS NOT NULL AND trimestre IS NOT NULL AND valor_despesas IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY registro_ans, conta, trimestre ORDER BY staged_at DESC, file_name DESC, valor_despesas DESC
) = 1
