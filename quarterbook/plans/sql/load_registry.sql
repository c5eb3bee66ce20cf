SELECT row_number() OVER (ORDER BY file_path, record_no) AS row_no,
       registro_operadora, cnpj, razao_social, modalidade, uf
FROM unpacked_registry
WHERE snapshot_date = (SELECT max(snapshot_date) FROM registry_files)
