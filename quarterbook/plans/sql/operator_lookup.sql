SELECT request_id, cnpj, registro_ans IS NOT NULL AS found, registro_ans, razao_social, modalidade, uf
FROM (SELECT DISTINCT request_id, cnpj FROM api_requests WHERE endpoint = 'detail') LEFT JOIN operadoras USING (cnpj)
