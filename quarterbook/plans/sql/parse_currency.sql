SELECT archive_path, member_name, line_no, CASE WHEN plain THEN 'plain' ELSE 'pt_BR' END AS number_format,
       valor_despesas, unreadable
FROM {{ledger_values}}
