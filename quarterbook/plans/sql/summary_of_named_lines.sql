-- Building block: the summary of whatever relation the including statement calls `named_lines`.
SELECT razao_social, uf, count(*) AS line_count, coalesce(sum(valor_despesas), 0)::DECIMAL(25, 2) AS total_despesas,
       {{ratio: sum(valor_despesas) | count(valor_despesas)}}::DECIMAL(15, 2) AS media_trimestral,
       stddev_samp(valor_despesas) AS desvio_padrao
FROM named_lines
WHERE razao_social IS NOT NULL
GROUP BY razao_social, uf
