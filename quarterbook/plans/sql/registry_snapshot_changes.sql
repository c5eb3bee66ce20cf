WITH listings AS (
    SELECT *, {{key: registro_operadora}} AS registro_ans
    FROM unpacked_registry
    WHERE registro_ans IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, registro_ans ORDER BY file_path, record_no) = 1
), steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM registry_files)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT later AS snapshot_date, registro_ans,
           CASE WHEN was.record_no IS NULL THEN 'ADDED' WHEN now.record_no IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
               AS change_type,
           CASE WHEN change_type = 'CHANGED' THEN concat_ws(',',
               CASE WHEN was.cnpj IS DISTINCT FROM now.cnpj THEN 'cnpj' END,
               CASE WHEN was.razao_social IS DISTINCT FROM now.razao_social THEN 'razao_social' END,
               CASE WHEN was.modalidade IS DISTINCT FROM now.modalidade THEN 'modalidade' END,
               CASE WHEN was.uf IS DISTINCT FROM now.uf THEN 'uf' END
           ) END AS changed_columns,
           was.razao_social AS old_name, now.razao_social AS new_name
    FROM (FROM listings JOIN steps ON snapshot_date = earlier) was
    FULL JOIN (FROM listings JOIN steps ON snapshot_date = later) now USING (later, registro_ans)
)
FROM compared WHERE changed_columns IS DISTINCT FROM ''
