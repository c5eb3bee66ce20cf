SELECT archive_path, member_name, split_part(regexp_replace(member_name, '[/\\]', '_', 'g'), '.', 1) AS source_name,
       size_bytes, sha256
FROM unpacked_members
WHERE intact
