WITH uses AS (
    SELECT {{digits: cnpj}} AS digits, {{strip: razao_social}} AS name, in_registry
    FROM (
        SELECT cnpj, razao_social, false AS in_registry FROM consolidated_lines
        UNION ALL
        SELECT cnpj, razao_social, true FROM registry_rows
    )
)
SELECT digits AS cnpj, name AS razao_social, count(*) OVER (PARTITION BY digits) AS name_count,
       count(*) FILTER (NOT in_registry) AS line_count, count(*) FILTER (in_registry) AS registry_count
FROM uses
WHERE {{whole_tax_id: digits}} AND name <> ''
GROUP BY digits, name
QUALIFY name_count > 1
