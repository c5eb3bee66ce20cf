SELECT trimestre, left(conta, cut) AS prefix, cut::INT AS prefix_length, count(*) AS line_count,
       count(DISTINCT registro_ans) AS operator_count, coalesce(sum(valor_despesas), 0)::DECIMAL(25, 2) AS total
FROM (SELECT *, unnest(generate_series(1, length(conta))) AS cut FROM despesas)
GROUP BY 1, 2, 3
