SELECT nullif(file_name, '') AS file_name, registro_ans, nullif(conta, '') AS conta, nullif(descricao, '') AS descricao,
       valor_despesas, nullif(trimestre, '') AS trimestre
FROM staged_lines
