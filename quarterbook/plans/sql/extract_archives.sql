WITH ledger_lines AS (FROM unpacked_lines)
SELECT archive_path, member_name, line_no, registro_ans, conta, descricao, valor_despesas,
       CASE WHEN date_column IS NOT NULL THEN dt_fim_exercicio ELSE path_period END AS trimestre
FROM {{judged_lines}} JOIN unpacked_members USING (archive_path, member_name)
WHERE is_leaf AND is_expense AND (date_column IS NOT NULL OR path_period IS NOT NULL)
