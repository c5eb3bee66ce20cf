WITH snapshots AS (
    SELECT snapshot_date, row_number() OVER in_time AS snapshot_no, lead(snapshot_date) OVER in_time AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM registry_files)
    WINDOW in_time AS (ORDER BY snapshot_date)
), listings AS (
    SELECT *, {{key: registro_operadora}} AS registro_ans
    FROM unpacked_registry JOIN snapshots USING (snapshot_date)
    WHERE registro_ans IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, registro_ans ORDER BY file_path, record_no) = 1
), versions AS (
    SELECT registro_ans, cnpj, razao_social, modalidade, uf, run, min(snapshot_date) AS valid_from,
           last(next_date ORDER BY snapshot_date) AS valid_to
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY registro_ans, cnpj, razao_social, modalidade, uf ORDER BY snapshot_no
        ) AS run
        FROM listings
    )
    GROUP BY ALL
), lines AS (
    SELECT registro_ans, trimestre, valor_despesas, row_number() OVER () AS line_no,
           make_timestamp(epoch_us(min(staged_at)))::DATE AS day
    FROM {{dated_staged_lines}}
    WHERE valor_despesas IS DISTINCT FROM 0
    GROUP BY registro_ans, conta, descricao, valor_despesas, trimestre_text, trimestre
), attributed AS (
    FROM lines LEFT JOIN versions USING (registro_ans)
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY valid_from > day, abs(day - valid_from)) = 1
)
SELECT registro_ans, trimestre, valid_from, valid_to,
       CASE WHEN valid_from IS NULL THEN 'UNLISTED' WHEN day < valid_from THEN 'EARLY'
            WHEN day >= valid_to THEN 'DELISTED' ELSE 'IN_FORCE' END AS basis,
       cnpj, razao_social, modalidade, uf, count(*) AS line_count, sum(valor_despesas)::DECIMAL(25, 2) AS total
FROM attributed
GROUP BY ALL
