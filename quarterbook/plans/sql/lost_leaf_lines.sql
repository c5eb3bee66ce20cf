WITH lines AS {{judged_lines}}
SELECT archive_path, member_name, line_no, registro_ans, conta, valor_despesas
FROM lines
WHERE registro_ans IS NOT NULL AND conta <> '' AND is_expense AND NOT is_leaf
  AND NOT EXISTS (
      FROM lines own
      WHERE own.archive_path = lines.archive_path AND own.member_name = lines.member_name
        AND own.registro_ans = lines.registro_ans AND own.conta <> lines.conta AND starts_with(own.conta, lines.conta)
  )
