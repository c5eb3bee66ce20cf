-- Building block: every ledger line with all that extraction asks about it.
SELECT line.*, account.is_leaf,
       count(dt_fim_exercicio) OVER (PARTITION BY line.archive_path, line.member_name) > 0 AS has_dates,
       {{path_period: line.archive_path}} AS path_period
FROM {{ledger_values}} line
JOIN {{leaf_accounts}} account
  ON line.archive_path = account.archive_path AND line.member_name = account.member_name
 AND line.conta IS NOT DISTINCT FROM account.conta
