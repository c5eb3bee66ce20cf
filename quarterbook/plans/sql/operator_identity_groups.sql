WITH RECURSIVE listed AS (
    SELECT DISTINCT registro_ans, digits FROM {{keyed_registry}} WHERE registro_ans IS NOT NULL
), links AS (
    SELECT DISTINCT one.registro_ans AS here, other.registro_ans AS there
    FROM listed one JOIN listed other USING (digits)
    WHERE {{whole_tax_id: digits}}
), reach(registro_ans, reached) AS (
    SELECT DISTINCT registro_ans, registro_ans FROM listed
    UNION
    SELECT registro_ans, there FROM reach JOIN links ON reached = here
)
SELECT registro_ans, min(reached) AS group_key, count(*) AS group_size FROM reach GROUP BY registro_ans
