WITH filed AS (
    SELECT archive_path, octet_length(file_bytes) AS size_bytes,
           try_cast(string_split(archive_path, '/')[-3] AS INT) AS ano,
           try_cast(string_split(archive_path, '/')[-2][2] AS INT) AS quarter_no
    FROM statement_archives
    WHERE regexp_matches(archive_path, '/[0-9]{4}/Q[1-4]/[^/]*\.zip$')
)
SELECT archive_path, ano, quarter_no, quarter_no || 'T' || ano AS quarter_label, size_bytes
FROM filed
WHERE ano * 10 + quarter_no BETWEEN 20223 AND 20252
QUALIFY dense_rank() OVER (ORDER BY ano DESC, quarter_no DESC) <= 3
