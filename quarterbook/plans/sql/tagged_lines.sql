-- Building block: the enriched lines with their validation status.
SELECT *, {{status: digits | written | razao_social}} AS status_validacao
FROM (SELECT *, {{digits: cnpj}} AS digits FROM {{enriched_lines}})
