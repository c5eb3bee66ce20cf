"""Mix sources to target weights using systematic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quarterbook.llm.frames import (
    repartition_if_small,
    unpack_row_struct,
    row_as_struct,
)
from quarterbook.llm.running_totals import with_running_totals
from quarterbook.llm.words import WORD_PATTERN
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.ranking import with_position
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.storage import materialize

# Expected copies are summed in fixed point, in units of 1 / _ONE_COPY, so the sums do not depend on partitioning.
_ONE_COPY = 1 << 24


def assign_cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign each `source` a `weight` of 1, 2, ..., `cycle`, 1, 2, ... in code point order, with null last."""
    ranked = with_position(docs.select("source").distinct(), asc_nulls_last("source"))
    return ranked.select("source", ((col("position") - 1) % cycle + 1).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target` and number of `copies`.

    A budget of `share` times the total word count is allocated by `weights` (`source`, `weight`). Each target is capped
    at `max_repeats` times the source size, and the excess is redistributed by weight. A document's expected number of
    copies is `target / source_size`. These values are accumulated per source from a random offset, and a document is
    sampled once for each integer its interval crosses. Because documents are sorted by size, the sampled word count
    differs from the target by at most the longest document. The result is deterministic for a given `seed`.

    Null is treated as a regular source. A source with no weight or no words gets no copies. A null or blank text has
    size 0. Duplicate rows are separate documents, other columns are ignored, and empty input returns an empty result.
    """
    return _build_mix_plan(docs, weights, share, max_repeats, seed).drop("fingerprint")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to the copy counts from `plan_mix`, preserving all columns.

    Copies are distributed evenly among rows with the same id, source and text, however many there are.
    """
    plan = _build_mix_plan(docs, weights, share, max_repeats, seed)
    counts = plan.groupBy("fingerprint").agg(
        F.sum("copies").alias("copies"), count("*").alias("twins")
    )
    counts = materialize(counts, "copies")
    rows = docs.select(_fingerprint(), row_as_struct())
    frequent_keys = FrequentKeys(counts, ["fingerprint"], weight="twins")
    sampled = lookup_join(
        rows,
        counts.filter("copies > 0 and twins = 1"),
        ["fingerprint"],
        frequent=frequent_keys,
    )
    if not (duplicate_counts := counts.filter("copies > 0 and twins > 1")).isEmpty():
        sampled = sampled.unionByName(
            _distribute_copies(
                lookup_join(
                    rows, duplicate_counts, ["fingerprint"], frequent=frequent_keys
                )
            )
        )
    return unpack_row_struct(
        sampled.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split a fingerprint's `copies` among its rows. Their positions are consecutive, so each remainder is unique."""
    # Range partitioning needs a tiebreaker to split equal rows. Materialize the ids to keep them stable across retries.
    with_ids = materialize(
        duplicates.withColumn("number", monotonically_increasing_id()), "twins"
    )
    copies_per_row = expr(
        "copies div twins + if(position % twins < copies % twins, 1, 0)"
    )
    ranked = with_position(with_ids, col("fingerprint"), col("number"))
    return ranked.withColumn("copies", copies_per_row).select(*duplicates.columns)


def _fingerprint() -> Column:
    return struct("doc_id", xxhash64(_source_key(), "text").alias("content")).alias(
        "fingerprint"
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: float, seed: int
) -> DataFrame:
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats must not be negative")
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = repartition_if_small(docs.select("doc_id", "source", "text")).select(
        _fingerprint(), "source", _source_key(), word_count
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _compute_source_targets(doc_sizes, weights, share, max_repeats)

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    with_steps = lookup_join(
        doc_sizes,
        sources.withColumn("step", F.round(sampling_rate * _ONE_COPY).cast("long")),
        ["key"],
    )
    sort_keys = ["key", "size", xxhash64(lit(seed), "fingerprint"), "fingerprint"]
    running_totals = with_running_totals(with_steps, sort_keys, reached=col("step"))

    source_starts = running_totals.groupBy("key").agg(
        F.min(col("reached") - col("step")).alias("start")
    )
    offset = pmod(xxhash64(lit(seed), "key"), lit(_ONE_COPY))
    rebased_totals = lookup_join(running_totals, source_starts, ["key"]).withColumn(
        "reached", col("reached") - col("start") + offset
    )
    copies = expr(f"reached div {_ONE_COPY} - (reached - step) div {_ONE_COPY}").alias(
        "copies"
    )
    return rebased_totals.select(
        "fingerprint.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies,
        "fingerprint",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's `key`, `source_size` and `target` by water-filling until no more sources hit their cap."""
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    sources = materialize(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "key",
                "source_size",
                least(cap, col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight
