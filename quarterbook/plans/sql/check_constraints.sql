WITH listed AS {{keyed_registry}},
registry_cells AS (
    SELECT 'registry_rows' AS table_name, row_no,
           CASE WHEN registro_ans IS NULL THEN 'NULL_KEY'
                WHEN count(*) OVER (PARTITION BY registro_ans) > 1 THEN 'DUPLICATE_KEY' END AS registro_operadora,
           CASE WHEN length(cnpj) > 20 THEN 'TOO_LONG' END AS cnpj,
           CASE WHEN length(razao_social) > 255 THEN 'TOO_LONG' END AS razao_social,
           CASE WHEN length(modalidade) > 100 THEN 'TOO_LONG' END AS modalidade,
           CASE WHEN length(uf) > 50 THEN 'TOO_LONG' END AS uf
    FROM listed
), line_cells AS (
    SELECT 'consolidated_lines' AS table_name, row_no,
           CASE WHEN parsed_key IS NOT NULL AND NOT EXISTS (FROM listed WHERE listed.registro_ans = parsed_key)
                THEN 'ORPHAN' END AS registro_ans,
           CASE WHEN length(conta) > 50 THEN 'TOO_LONG' END AS conta,
           CASE WHEN length(descricao) > 255 THEN 'TOO_LONG' END AS descricao,
           CASE WHEN NOT {{is_number: valor_despesas}} THEN 'NOT_A_NUMBER'
                WHEN valor_despesas IS NOT NULL AND {{amount: valor_despesas}} IS NULL THEN 'OUT_OF_RANGE'
           END AS valor_despesas
    FROM (SELECT *, {{key: registro_ans}} AS parsed_key FROM consolidated_lines)
)
FROM registry_cells UNPIVOT (rule FOR column_name IN (registro_operadora, cnpj, razao_social, modalidade, uf))
UNION ALL
FROM line_cells UNPIVOT (rule FOR column_name IN (registro_ans, conta, descricao, valor_despesas))
