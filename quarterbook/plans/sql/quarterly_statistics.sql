WITH periods AS (
    SELECT razao_social, coalesce(uf, 'DESCONHECIDO') AS uf, trimestre, sum(valor_despesas) AS total
    FROM despesas JOIN operadoras USING (registro_ans)
    WHERE razao_social IS NOT NULL AND trimestre IS NOT NULL AND valor_despesas IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT razao_social, uf, count(*) AS period_count, sum(total)::DECIMAL(25, 2) AS total_despesas,
       {{ratio: sum(total) | count(*)}} AS media_trimestral, stddev_samp(total) AS desvio_padrao
FROM periods
GROUP BY razao_social, uf
