-- The line counts that `approx_frequent_accounts` estimates.
SELECT conta, count(*) AS line_count FROM {{ledger_values}} WHERE conta <> '' GROUP BY conta
