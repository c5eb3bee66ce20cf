SELECT archive_path, member_name, charset, delimiter, field_count, date_column, missing_columns
FROM unpacked_members
WHERE intact
