SELECT archive_path, member_name, line_no, registro_ans, conta, descricao, valor_despesas,
       CASE WHEN has_dates THEN dt_fim_exercicio ELSE path_period END AS trimestre
FROM {{judged_lines}}
WHERE is_leaf AND is_expense AND (has_dates OR path_period IS NOT NULL)
