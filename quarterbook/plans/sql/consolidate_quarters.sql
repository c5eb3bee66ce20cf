SELECT registro_ans, NULL::VARCHAR AS cnpj, NULL::VARCHAR AS razao_social,
       trimestre, ano, valor_despesas, descricao, conta
FROM {{stream_consolidate}}
