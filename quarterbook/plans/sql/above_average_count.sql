SELECT count(*) AS qtd_operadoras_encontradas
FROM (SELECT DISTINCT registro_ans FROM {{operator_period_totals}} WHERE periods_above >= 2)
