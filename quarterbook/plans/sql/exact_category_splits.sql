-- The rows of `infer_operator_category`, without the prediction.
SELECT registro_ans, modalidade,
       CASE WHEN coalesce(modalidade, 'DESCONHECIDO') = 'DESCONHECIDO' THEN 'UNKNOWN'
            WHEN registro_ans % 5 = 0 THEN 'TEST' ELSE 'TRAIN' END AS split
FROM operadoras SEMI JOIN {{exact_group_spending}} USING (registro_ans)
