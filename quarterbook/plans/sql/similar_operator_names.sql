-- DuckDB counts edits in bytes, so the letters outside ASCII are first swapped for one-byte stand-ins: control
-- characters and lower-case letters, which upper-case names do not hold.
WITH named AS (
    SELECT registro_ans, uf, upper(trim(regexp_replace(razao_social, '[\pZ\t-\r\x85]+', ' ', 'g'))) AS name
    FROM operadoras
    WHERE uf IS NOT NULL AND name <> ''
), wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter FROM named)
), narrowed AS (
    SELECT registro_ans, uf,
           translate(name, letters, array_to_string([chr(code::INT) FOR code IN range(1, 32) || range(97, 123)], ''))
               AS name
    FROM named, wide
)
SELECT one.registro_ans AS key_a, other.registro_ans AS key_b, uf, levenshtein(one.name, other.name)::INT AS distance
FROM narrowed one JOIN narrowed other USING (uf)
WHERE key_a < key_b AND abs(length(one.name) - length(other.name)) <= 2 AND distance <= 2
