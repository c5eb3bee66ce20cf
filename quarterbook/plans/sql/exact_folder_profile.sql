-- The figures that `approx_ledger_profile` estimates.
SELECT regexp_replace(archive_path, '/?[^/]*$', '') AS folder,
       [count(*), count(DISTINCT registro_ans), count(DISTINCT nullif(conta, ''))] AS figures
FROM {{ledger_values}}
GROUP BY folder
