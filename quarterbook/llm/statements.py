"""Reference implementations of selected `queries` in DuckDB SQL, used by the tests to verify their results."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_PUNCTUATION = r"[[:punct:]¡«»¿–—‘’‚“”„…]+"

_WORD_POSITIONS_SQL = f"""
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
"""

_TERMS_SQL = f"""
    SELECT doc_id, term, row_number() OVER (PARTITION BY doc_id ORDER BY place) AS place
    FROM (
        SELECT *, regexp_replace(lower(word), '^{_PUNCTUATION}|{_PUNCTUATION}$', '', 'g') AS term
        FROM ({_WORD_POSITIONS_SQL})
    )
    WHERE term <> ''
"""


def _build_ngrams_sql(ngram_size: int) -> str:
    """Build a query that adds `run`, the n-gram of up to `ngram_size` words starting at each word."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER along" for offset in range(ngram_size)
    )
    window_clause = "WINDOW along AS (PARTITION BY doc_id ORDER BY place)"
    return f"SELECT *, concat_ws(' ', {lead_exprs}) AS run FROM ({_WORD_POSITIONS_SQL}) {window_clause}"


NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM ({_build_ngrams_sql(5)}) WHERE place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, min(origin) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

BACKOFF_SCORES_SQL = f"""
WITH grams AS (
    SELECT *, lag(term) OVER along AS last, lag(term, 2) OVER along AS before_last
    FROM ({_TERMS_SQL})
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS words,
           count(*) OVER (PARTITION BY term) - count(*) OVER (PARTITION BY term, doc_id) AS unigrams,
           count(last) OVER (PARTITION BY last, term) - count(last) OVER (PARTITION BY last, term, doc_id) AS bigrams,
           count(before_last) OVER (PARTITION BY before_last, last, term)
               - count(before_last) OVER (PARTITION BY before_last, last, term, doc_id) AS trigrams
    FROM grams
), scored AS (
    SELECT doc_id, unigrams,
           CASE WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER along
                WHEN bigrams > 0 THEN pow(0.4, least(place, 3) - 2) * bigrams / lag(unigrams) OVER along
                ELSE pow(0.4, least(place, 3) - 1) * greatest(unigrams::DOUBLE, 0.4) / words END AS score
    FROM elsewhere
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unigrams = 0) AS n_unknown,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

BM25_NEIGHBOURS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS times, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS holders, sum(count(*)) OVER () AS all_words,
           (SELECT count(*) FROM documents) AS all_docs
    FROM ({_TERMS_SQL})
    GROUP BY doc_id, term
), scores AS (
    SELECT asked.doc_id AS query_id, found.doc_id, round(sum(
               asked.times * ln(1 + (found.all_docs - found.holders + 0.5) / (found.holders + 0.5)) * found.times * 2.2
               / (found.times + 1.2 * (0.25 + 0.75 * found.length * found.all_docs / found.all_words))
           ), 6) AS score
    FROM postings asked JOIN postings found USING (term)
    WHERE asked.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place AS start
    FROM ({_build_ngrams_sql(8)})
    WHERE place <= n_words - 7
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
