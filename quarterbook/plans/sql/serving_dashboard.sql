WITH leaders AS (
    SELECT row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf)::INT AS position, razao_social,
           total_despesas AS operator_total
    FROM {{stream_expense_summary}}
), figures AS (
    SELECT sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas,
           {{ratio: sum(valor_despesas) | count(valor_despesas)}}::DECIMAL(15, 2) AS media_despesas
    FROM despesas
)
SELECT leaders.*, figures.* FROM figures LEFT JOIN leaders ON position <= 5
