WITH codes AS (
    SELECT archive_path, member_name, {{strip: cd_conta_contabil}} AS conta, count(*) AS line_count
    FROM ledger_lines
    GROUP BY ALL
)
SELECT archive_path, member_name, conta,
       NOT EXISTS (
           FROM codes longer
           WHERE longer.archive_path = codes.archive_path AND longer.member_name = codes.member_name
             AND longer.conta <> codes.conta AND starts_with(longer.conta, codes.conta)
       ) AS is_leaf,
       line_count
FROM codes
