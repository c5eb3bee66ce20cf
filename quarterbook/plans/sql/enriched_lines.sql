-- Building block: the enriched lines, still with the amount as it was written.
SELECT line.row_no, listed.row_no AS registry_row_no, line.parsed_key AS registro_ans,
       coalesce(listed.cnpj, line.cnpj) AS cnpj, coalesce(listed.razao_social, line.razao_social) AS razao_social,
       coalesce(modalidade, 'DESCONHECIDO') AS modalidade, coalesce(uf, 'DESCONHECIDO') AS uf,
       trimestre, ano, {{amount: line.valor_despesas}} AS valor_despesas, descricao, conta,
       CASE WHEN listed.cnpj IS NULL THEN 'NAO_ENCONTRADO' ELSE 'ENCONTRADO' END AS status_cadastro,
       line.valor_despesas AS written
FROM (SELECT *, {{key: registro_ans}} AS parsed_key FROM consolidated_lines) line
LEFT JOIN {{keyed_registry}} listed ON line.parsed_key = listed.registro_ans
