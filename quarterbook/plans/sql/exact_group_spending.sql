-- The spending from which `operator_segments` makes its profiles.
SELECT registro_ans, left(conta, 3) AS account_group, sum(valor_despesas)::DOUBLE AS spent
FROM despesas
WHERE registro_ans IS NOT NULL AND conta <> '' AND valor_despesas > 0
GROUP BY registro_ans, account_group
