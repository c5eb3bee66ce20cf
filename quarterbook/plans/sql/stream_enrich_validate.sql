SELECT row_no, registry_row_no, registro_ans, cnpj, razao_social, uf, valor_despesas, status_cadastro, status_validacao
FROM {{tagged_lines}}
