-- The job's column `detail` is free text, and is not stated here.
SELECT archive_path, member_name,
       CASE WHEN member_name IS NULL THEN 'BAD_ARCHIVE'
            WHEN NOT intact THEN 'BAD_MEMBER'
            WHEN delimiter IS NULL THEN 'NO_TABLE'
            WHEN missing_columns <> '' THEN 'MISSING_COLUMNS'
            WHEN date_column IS NULL AND ({{path_period: archive_path}}) IS NULL THEN 'NO_PERIOD'
       END AS reason
FROM unpacked_members
WHERE reason IS NOT NULL
