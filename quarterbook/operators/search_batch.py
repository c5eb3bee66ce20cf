"""Batch execution of paginated searches without materializing every hit for a term.

Operators are bucketed into key ranges. Hits are first counted per term and range, which gives each term's total and
identifies the ranges that each page spans. Hits are then fetched only for those ranges.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    contains,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    lower,
    replace,
    rlike,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from quarterbook.functions.search_terms import (
    is_literal,
    is_wildcards_only,
    extract_literal_segments,
    term_to_regex,
)
from quarterbook.operators.search import DEFAULT_PAGE_SIZE, filter_searchable
from quarterbook.scaling.concurrency import side_by_side
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.sizes import get_shuffle_partitions
from quarterbook.storage import materialize

# N-gram lengths used to join search terms to operators. Each length in use costs one pass over every name.
_NGRAM_LENGTHS = (1, 2, 3, 4, 6, 9)

_SEARCH_COLUMNS = ("razao_social", "cnpj")
_PAGE_KEY_COLUMNS = ("term", "offset", "size")


def run_batch_search(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Return each request's `status`, its `total` hit count, and the comma-separated operator keys on its page.

    Requests are deduplicated, so each distinct term is searched once and each distinct page is computed once.
    """
    term = lower(coalesce("search_term", lit("")))
    page_size = coalesce("page_size", lit(DEFAULT_PAGE_SIZE)).cast("bigint")
    parsed_requests = requests.select(
        "request_id",
        when(is_wildcards_only(term), replace(term, lit("%")))
        .otherwise(term)
        .alias("term"),
        ((coalesce("page_no", lit(1)).cast("bigint") - 1) * page_size).alias("offset"),
        page_size.alias("size"),
    )
    distinct_requests, texts = side_by_side(
        requests.sparkSession,
        lambda: materialize(parsed_requests.distinct(), "requests"),
        lambda: _bucket_texts_by_key_range(operators),
    )
    has_valid_paging = (col("offset") >= 0) & (col("size") >= 0)
    page_results = materialize(
        _paginate_hits(
            distinct_requests.filter(has_valid_paging).select(*_PAGE_KEY_COLUMNS), texts
        ),
        "pages",
    )
    return lookup_join(
        distinct_requests, page_results, _PAGE_KEY_COLUMNS, "left"
    ).select(
        "request_id",
        when(has_valid_paging, "OK").otherwise("BAD_PAGING").alias("status"),
        when(has_valid_paging, coalesce("total", lit(0))).alias("total"),
        when(has_valid_paging, coalesce("page_keys", lit(""))).alias("page_keys"),
    )


def _bucket_texts_by_key_range(operators: DataFrame) -> DataFrame:
    """Return each searchable operator's lowercased search columns, their maximum `length`, and a key-ordered `range`.

    Each range holds about sqrt(n) operators, which keeps both the counts per term and the hits per range small.
    """
    texts = filter_searchable(operators).select(
        "registro_ans", *(lower(name).alias(name) for name in _SEARCH_COLUMNS)
    )
    num_partitions = get_shuffle_partitions(operators.sparkSession)
    range_size = math.isqrt(operators.count()) + 1
    sorted_texts = texts.repartitionByRange(
        num_partitions, "registro_ans"
    ).sortWithinPartitions("registro_ans")
    bucketed_texts = sorted_texts.withColumn(
        "range", expr(f"monotonically_increasing_id() div {range_size}")
    )
    return materialize(
        bucketed_texts.withColumn("length", greatest(*map(F.length, _SEARCH_COLUMNS))),
        "texts",
    )


def _paginate_hits(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `total` and `page_keys` for each distinct page whose term has hits."""
    terms = pages.select("term").distinct()
    wildcards_only = is_wildcards_only(col("term"))
    postings, rarest_ngrams = _build_ngram_index(terms.filter(~wildcards_only), texts)
    candidates = lookup_join(postings, rarest_ngrams, ["gram"], repeats=True)
    hit_counts = (
        candidates.filter(_contains_term())
        .groupBy(*rarest_ngrams.columns, "range")
        .agg(count("*").alias("hits"))
    )
    hit_counts = hit_counts.unionByName(
        _count_wildcard_only_hits(terms.filter(wildcards_only), texts),
        allowMissingColumns=True,
    )
    term_window = Window.partitionBy("term")
    hits = col("hits")
    cumulative_counts = hit_counts.withColumns(
        {
            "total": F.sum(hits).over(term_window),
            "before": F.sum(hits).over(term_window.orderBy("range")) - hits,
        }
    )

    # `first` and `last` are the page's 1-based, inclusive bounds in a range. Keep the first range to retain the total.
    offset_in_range = col("offset") - col("before")
    first = col("first")
    last = col("last")
    page_ranges = lookup_join(
        cumulative_counts,
        pages.distinct(),
        ["term"],
        repeats=True,
        costly=True,
        part_of=pages,
    )
    page_ranges = page_ranges.withColumn("first", greatest(offset_in_range + 1, lit(1)))
    page_ranges = page_ranges.withColumn(
        "last", least(offset_in_range + col("size"), hits)
    )
    page_slices = materialize(
        page_ranges.filter((first <= last) | (col("before") == 0)), "parts"
    )

    ranges_to_fetch = (
        page_slices.filter(first <= last)
        .select(*rarest_ngrams.columns, "range")
        .distinct()
    )
    wildcard_candidates = lookup_join(
        texts,
        ranges_to_fetch.filter(wildcards_only),
        ["range"],
        repeats=True,
        part_of=page_slices,
    )
    ngram_candidates = lookup_join(
        postings,
        ranges_to_fetch.filter(~wildcards_only),
        ["gram", "range"],
        repeats=True,
        part_of=page_slices,
    )
    hit_columns = ["term", "range", "registro_ans"]
    fetched_hits = (
        ngram_candidates.filter(_contains_term())
        .select(*hit_columns)
        .union(
            wildcard_candidates.filter("length >= length(term)").select(*hit_columns)
        )
    )
    range_window = Window.partitionBy("term", "range").orderBy("registro_ans")
    numbered_hits = fetched_hits.withColumn("number", row_number().over(range_window))

    page_positions = page_slices.withColumn(
        "number", explode_outer(when(first <= last, sequence(first, last)))
    )
    page_keys = array_join(
        sort_array(collect_list("registro_ans")).cast("array<string>"), ","
    )
    page_hits = page_positions.join(numbered_hits, ["term", "range", "number"], "left")
    return page_hits.groupBy(*_PAGE_KEY_COLUMNS, "total").agg(
        page_keys.alias("page_keys")
    )


def _count_wildcard_only_hits(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Count `hits` per range for `_`-only terms using a length histogram. Any text at least as long matches."""
    histogram = texts.groupBy("range", "length").agg(count("*").alias("texts"))
    terms_with_ranges = terms.withColumn(
        "ranges", texts.agg(collect_set("range")).scalar()
    )
    term_range_pairs = terms_with_ranges.select(
        "term", F.length("term").alias("length"), explode("ranges").alias("range")
    )
    cumulative_count = F.sum("texts").over(
        Window.partitionBy("range").orderBy(desc("length"))
    )
    hit_counts = histogram.unionByName(
        term_range_pairs, allowMissingColumns=True
    ).select("term", "range", cumulative_count.alias("hits"))
    return hit_counts.dropna()


def _build_ngram_index(
    terms: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the postings (one row per text and `gram` shared with any term) and each term's rarest n-gram.

    A text can only match a term if it contains every n-gram of the term's literal segments, so any one of them is
    enough to find the term's candidates.
    """
    segments = terms.select(
        "term", explode(extract_literal_segments(col("term"))).alias("text")
    )
    max_ngram_length = coalesce(
        *(
            when(F.length("text") >= length, length)
            for length in reversed(_NGRAM_LENGTHS)
        )
    )
    term_ngrams = _explode_ngrams(
        segments.withColumn("width", max_ngram_length)
    ).select("term", "width", "gram")
    term_ngrams = materialize(term_ngrams.distinct(), "grams")

    ngram_lengths = term_ngrams.agg(collect_set("width")).scalar()
    concatenated_texts = texts.withColumns(
        {"text": concat_ws(" ", *_SEARCH_COLUMNS), "widths": ngram_lengths}
    )
    text_ngrams = _explode_ngrams(
        concatenated_texts.withColumn("width", explode("widths"))
    ).select("registro_ans", "gram")
    shared_ngrams = lookup_join(
        text_ngrams,
        term_ngrams.select("gram").distinct(),
        ["gram"],
        "left_semi",
        part_of=term_ngrams,
    )
    ngrams_by_operator = shared_ngrams.groupBy("registro_ans").agg(
        collect_set("gram").alias("grams")
    )
    indexed_texts = materialize(
        texts.join(ngrams_by_operator, "registro_ans"), "postings"
    )
    postings = indexed_texts.select(*texts.columns, explode("grams").alias("gram"))

    frequencies = postings.groupBy("gram").agg(count("*").alias("operators"))
    rarest_ngram_expr = F.min(struct(coalesce("operators", lit(0)), "gram"))[
        "gram"
    ].alias("gram")
    rarest_ngrams = (
        lookup_join(term_ngrams, frequencies, ["gram"], "left", part_of=term_ngrams)
        .groupBy("term")
        .agg(rarest_ngram_expr)
    )
    pattern = when(~is_literal(col("term")), term_to_regex(col("term")))
    return postings, materialize(
        rarest_ngrams.withColumn("pattern", pattern), "anchors"
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per `gram` of length `width`."""
    last_start = greatest(F.length("text") - col("width") + 1, lit(1))
    exploded = df.withColumn("start", explode(sequence(lit(1), last_start)))
    return exploded.withColumn("gram", substr("text", "start", "width"))


def _contains_term() -> Column:
    """Return whether a candidate's name or tax id contains the full search term."""
    term, pattern = col("term"), col("pattern")
    matches_name, matches_tax_id = (
        when(pattern.isNull(), contains(name, term)).otherwise(rlike(name, pattern))
        for name in _SEARCH_COLUMNS
    )
    return matches_name | matches_tax_id
