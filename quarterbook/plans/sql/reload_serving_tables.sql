SELECT registro_ans, trimestre, ano, conta, descricao, valor_despesas
FROM {{enriched_lines}} SEMI JOIN {{load_operators}} USING (registro_ans)
