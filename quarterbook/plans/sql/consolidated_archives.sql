-- Building block: the lines of the relation `extracted`, consolidated, in the shape of `consolidated_lines`.
WITH staged_lines AS (SELECT 'staged.csv' AS file_name, * FROM extracted)
SELECT row_number() OVER () AS row_no,
       * REPLACE (registro_ans::VARCHAR AS registro_ans, valor_despesas::VARCHAR AS valor_despesas)
FROM {{consolidate_quarters}}
