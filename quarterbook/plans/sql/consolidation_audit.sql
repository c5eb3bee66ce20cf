WITH lines AS (
    SELECT registro_ans, conta, descricao, valor_despesas, trimestre_text, trimestre, count(*) AS copies
    FROM {{dated_staged_lines}}
    GROUP BY ALL
)
SELECT trimestre, sum(copies)::BIGINT AS rows_read, (sum(copies) - count(*))::BIGINT AS repeats_removed,
       count(*) FILTER (valor_despesas = 0) AS zeros_removed,
       count(*) FILTER (valor_despesas IS DISTINCT FROM 0) AS rows_out,
       count(*) FILTER (valor_despesas < 0) AS negative_rows,
       count(*) FILTER (valor_despesas IS NULL) AS null_amount_rows,
       coalesce(sum(valor_despesas), 0)::DECIMAL(25, 2) AS total
FROM lines
GROUP BY trimestre
