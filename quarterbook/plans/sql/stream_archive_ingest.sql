SELECT archive_path, count(DISTINCT member_name) AS member_count, count(line_no) AS line_count,
       count(line_no) - count(vl_saldo_final) AS null_amounts
FROM statement_archives LEFT JOIN unpacked_lines USING (archive_path)
WHERE ends_with(archive_path, '.zip')
GROUP BY archive_path
