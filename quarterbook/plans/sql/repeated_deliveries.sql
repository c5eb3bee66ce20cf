SELECT sha256, first(archive_path ORDER BY landed_at, archive_path, member_name) AS archive_path,
       first(member_name ORDER BY landed_at, archive_path, member_name) AS member_name, count(*) AS deliveries,
       CASE WHEN count(date_column) > 0 THEN 1 ELSE count(DISTINCT {{path_period: archive_path}}) END AS counted_times,
       (sum(size_bytes) - min(size_bytes))::BIGINT AS repeated_bytes
FROM unpacked_members JOIN statement_archives USING (archive_path)
WHERE missing_columns = ''
GROUP BY sha256
HAVING deliveries > 1
