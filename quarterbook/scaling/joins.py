"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from quarterbook.scaling.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.storage import materialize


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    repeats: bool = False,
    frequent: FrequentKeys | None = None,
    costly: bool = False,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `df`, whose join keys may be heavily skewed, to `lookup`.

    The lookup is broadcast only if its measured, uncompressed size is within the session's
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides are shuffled and hot keys are salted.
    Adaptive query execution alone is not enough: it cannot split a skewed join when one side comes directly from an
    aggregation, nor can it split the right side of a left join.

    how: `inner` or `left`. `left_semi` and `left_anti` are also supported when `repeats` is false.
    repeats: whether the lookup may have many rows per key, in which case its hot keys are salted too.
    frequent: the hot keys of `df`, if already known or cheaper to compute from another source. A streaming DataFrame
        cannot be counted, so it is salted only when this is provided.
    costly: whether `df` is expensive to recompute and should be materialized before its keys are counted.
    part_of: a table at least as large as the lookup. If it is within the threshold, the lookup is not measured.
    """
    keys = list(keys)
    if part_of is not None and fits_broadcast(part_of):
        return df.join(broadcast(lookup), keys, how)
    if 0 < get_broadcast_threshold(df.sparkSession) < estimate_size_bytes(lookup):
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    if df.isStreaming and frequent is None:
        return df.join(lookup.hint("merge"), keys, how)

    df = materialize(df, "rows") if costly else df
    df_hot_keys = FrequentKeys(df, keys) if frequent is None else frequent
    lookup_hot_keys = (
        FrequentKeys(lookup.dropna(subset=keys), keys) if repeats else None
    )
    df = df_hot_keys.salted(df, "_salt")
    lookup = df_hot_keys.repeated(lookup, "_salt")
    if not lookup_hot_keys:
        return df.join(lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")

    df = lookup_hot_keys.repeated(df, "_part")
    lookup = lookup_hot_keys.salted(lookup, "_part")
    joined = df.join(
        lookup.withColumn("_met", lit(True)).hint("merge"),
        [*keys, "_salt", "_part"],
        how,
    )
    # A hot key in the lookup always has matches, so drop the spurious unmatched rows caused by empty salt buckets.
    return (
        lookup_hot_keys.flagged(joined, "_listed")
        .filter("_met or not _listed")
        .drop("_salt", "_part", "_met", "_listed")
    )
