WITH uses AS (
    SELECT {{strip: cd_conta_contabil}} AS conta, descricao, count(*) AS n
    FROM ledger_lines
    WHERE conta <> ''
    GROUP BY ALL
), codes AS (
    SELECT conta, first(descricao ORDER BY descricao IS NULL, n DESC, descricao) AS descricao,
           sum(n)::BIGINT AS line_count
    FROM uses
    GROUP BY conta
), descent AS (
    SELECT codes.conta, above.conta AS ancestor
    FROM codes JOIN codes above ON codes.conta <> above.conta AND starts_with(codes.conta, above.conta)
)
SELECT conta, max(ancestor) AS parent_conta, coalesce(min(ancestor), conta) AS root_conta,
       count(ancestor)::INT AS depth, conta NOT IN (SELECT ancestor FROM descent) AS is_leaf, descricao, line_count
FROM codes LEFT JOIN descent USING (conta)
GROUP BY conta, descricao, line_count
