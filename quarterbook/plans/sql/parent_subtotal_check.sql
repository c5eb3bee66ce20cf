WITH amounts AS (
    SELECT DISTINCT archive_path, member_name, registro_ans, conta, coalesce(valor_despesas, 0) AS amount
    FROM {{ledger_values}}
    WHERE registro_ans IS NOT NULL AND conta <> ''
), accounts AS (
    SELECT archive_path, member_name, registro_ans, conta, sum(amount) AS amount FROM amounts GROUP BY ALL
), descent AS (
    SELECT archive_path, member_name, registro_ans, above.conta, above.amount AS reported,
           below.conta AS descendant, below.amount
    FROM accounts above JOIN accounts below USING (archive_path, member_name, registro_ans)
    WHERE below.conta <> above.conta AND starts_with(below.conta, above.conta)
), parents AS (
    SELECT archive_path, member_name, registro_ans, conta AS descendant FROM descent
)
SELECT archive_path, member_name, registro_ans, conta, reported::DECIMAL(25, 2) AS reported,
       sum(amount)::DECIMAL(25, 2) AS leaf_total, count(*) AS leaf_count,
       (reported - sum(amount))::DECIMAL(25, 2) AS difference
FROM descent ANTI JOIN parents USING (archive_path, member_name, registro_ans, descendant)
GROUP BY archive_path, member_name, registro_ans, conta, descent.reported
HAVING difference <> 0
