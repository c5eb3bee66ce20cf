"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs.

If a string is split into `max_edits + 1` segments, any string within that distance contains one of them unchanged at
nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only strings sharing such a segment, which form
a *block*, need to be compared. Company names share long suffixes, so some blocks are very large. Removing a shared
segment keeps a matching pair within the distance, so these blocks are split on the remainders until they are small.

An entry assigns one string to one block: `rest` is its remainder, `width` is the length of the remainders it probes
for, and `anchored` means none of its segments were shifted, as is the case for the shorter string of a pair.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize


def find_similar_pairs(
    texts: DataFrame,
    group_cols: Sequence[str],
    max_edits: int,
    max_block_size: int = 200,
) -> DataFrame:
    """Find all pairs `(id_a, id_b, distance)` with `id_a < id_b`, equal `group_cols` and `distance <= max_edits`.

    `id` must be unique in `texts`, and `text` must be unique within each group. Blocks with more than `max_block_size`
    entries are split again; this affects performance but never the result.
    """
    entries = _split_blocks(
        _build_length_blocks(texts, group_cols, max_edits), max_edits
    )
    finalized_entries = []
    while True:
        oversized_blocks = materialize(
            _find_oversized_blocks(entries, max_edits, max_block_size), "blocks"
        )
        if oversized_blocks.isEmpty():
            break
        finalized_entries.append(
            lookup_join(
                entries, oversized_blocks.select("block"), ["block"], "left_anti"
            )
        )
        anchored_blocks = oversized_blocks.filter("any_anchored").select("block")
        entries_to_split = lookup_join(entries, anchored_blocks, ["block"], "left_semi")
        entries = _split_blocks(
            materialize(entries_to_split.distinct(), "entries"), max_edits
        )
    return _compare_candidates(
        reduce(DataFrame.unionByName, finalized_entries, entries), group_cols, max_edits
    )


def _build_length_blocks(
    texts: DataFrame, group_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Assign each string to a block for its own length and for each length up to `max_edits` shorter."""
    length = F.length("text")
    widths = explode(sequence(greatest(length - max_edits, lit(0)), length))
    return texts.select(*group_cols, "id", "text", widths.alias("width")).withColumns(
        {
            "block": xxhash64(*group_cols, "width"),
            "rest": col("text"),
            "anchored": col("width") == length,
        }
    )


def _split_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-block per segment and possible shift of that segment.

    In a matching pair, some segment `i` is unchanged with at most `i` edits before it and `max_edits - i` after it,
    which bounds the shift from both ends.
    """
    segment, shift, remainder, width = (
        col(name) for name in ("piece", "shift", "rest", "width")
    )
    length_diff = F.length(remainder) - width
    shifts = sequence(
        greatest(-segment, length_diff - max_edits + segment),
        least(segment, length_diff + max_edits - segment),
    )

    def segment_boundary(index: Column) -> Column:
        return floor(width * index / (max_edits + 1)).cast("int")

    start = segment_boundary(segment) + shift
    end = segment_boundary(segment + 1) + shift
    return (
        entries.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .filter((start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "block": xxhash64(
                    "block", segment, substr(remainder, start + 1, end - start)
                ),
                "rest": concat(left(remainder, start), substr(remainder, end + 1)),
                "width": width - (end - start),
                "anchored": col("anchored") & (shift == 0),
            }
        )
        .drop("piece", "shift")
    )


def _find_oversized_blocks(
    entries: DataFrame, max_edits: int, max_block_size: int
) -> DataFrame:
    """Find blocks to split again. Those with `width <= max_edits` are skipped, as their anchored strings all match."""
    return (
        entries.filter(col("width") > max_edits)
        .groupBy("block")
        .agg(count("*").alias("size"), bool_or("anchored").alias("any_anchored"))
        .filter(col("size") > max_block_size)
    )


def _compare_candidates(
    entries: DataFrame, group_cols: Sequence[str], max_edits: int
) -> DataFrame:
    join_keys = [*group_cols, "block"]
    anchors = entries.filter("anchored").select(
        *join_keys, col("id").alias("other_id"), col("text").alias("other")
    )
    # Equal-length strings match in both directions; keep one to avoid duplicate comparisons.
    is_canonical_order = (F.length("other") < F.length("text")) | (
        col("other_id") < col("id")
    )
    return (
        entries.join(anchors.hint("merge"), join_keys)
        .filter(is_canonical_order)
        .select(
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
            levenshtein("text", "other", max_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
