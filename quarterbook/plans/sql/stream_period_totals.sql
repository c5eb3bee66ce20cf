SELECT uf, trimestre, count(*) AS line_count, sum(valor_despesas)::DECIMAL(25, 2) AS despesas_totais,
       count(DISTINCT registro_ans) AS qtd_operadoras
FROM despesas JOIN operadoras USING (registro_ans)
GROUP BY uf, trimestre
