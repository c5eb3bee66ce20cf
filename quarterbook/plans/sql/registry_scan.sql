SELECT file_path, snapshot_date, record_no, registro_operadora, cnpj, razao_social, modalidade, uf
FROM unpacked_registry
