SELECT position::INT AS position, razao_social, leaders.total_despesas AS operator_total, figures.*
FROM (
    SELECT sum(valor_despesas)::DECIMAL(25, 2) AS total_despesas,
           {{ratio: sum(valor_despesas) | count(valor_despesas)}}::DECIMAL(15, 2) AS media_despesas
    FROM {{reload_serving_tables}}
) figures
LEFT JOIN {{export_expense_summary}} leaders ON position <= 5
