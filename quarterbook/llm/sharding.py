"""Split a corpus into contiguous shards, minimizing the maximum shard size and keeping identical texts together."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from quarterbook.llm.frames import unpack_row_struct
from quarterbook.llm.running_totals import with_running_totals
from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize, create_local_dataframe

# Each refinement pass splits the ranges within about _NEARBY_GROUPS groups of a candidate boundary into _FAN_OUT parts.
_FAN_OUT = 256
_NEARBY_GROUPS = 32


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    overhead: int = 16,
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns plus each row's `size`, 0-based `shard` and consecutive 0-based `slot` in that shard.

    A row's size is its text's UTF-8 byte length plus `overhead`. Identical texts form a group that is never split, and
    groups are ordered by their minimum `doc_id`. A binary search finds the smallest capacity at which greedy packing
    needs at most `shards` shards; no shard exceeds it. Where that capacity leaves slack, such as when one group is
    very large, the boundaries are chosen to balance the other shards.

    Null texts count as zero bytes and form one group. Duplicate rows each get a slot. Null ids sort first. With fewer
    groups than shards the trailing shards stay empty, and empty input returns an empty result. The three output
    columns overwrite `carry` columns with the same names.
    """
    if shards < 1 or overhead < 1:
        raise ValueError("shards and overhead must be at least 1")
    rows = _with_cumulative_offsets(docs, overhead, carry)
    groups = materialize(
        rows.groupBy("group").agg(
            F.max("end").alias("end"), F.sum("size").alias("size")
        ),
        "groups",
    )
    boundaries = _find_minimax_boundaries(_GroupBoundaries(groups), shards)

    sharded = _join_ranges(
        rows, [(low + 1, high) for low, high in pairwise(boundaries)], "shard"
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    indexed = sharded.join(broadcast(shard_starts), "shard").withColumn(
        "slot", col("position") - col("first")
    )
    return unpack_row_struct(indexed, "size", "shard", "slot")


def write_shards(docs: DataFrame, output_dir: str, shards: int) -> None:
    """Write all columns to a new Parquet directory, partitioned by `shard` and with files sorted by `slot`."""
    assign_shards(docs, shards, carry=["*"]).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _with_cumulative_offsets(
    docs: DataFrame, overhead: int, carry: Sequence[Column | str]
) -> DataFrame:
    """Order the rows by group and add each row's `end` offset and global `position`. A group may span partitions."""
    doc_sizes = docs.select(
        struct(*carry).alias("row"),
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + overhead).alias("size"),
        coalesce(unhex(sha2("text", 256)), lit(b"")).alias("group"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    with_min_id = lookup_join(
        doc_sizes,
        doc_sizes.groupBy("group").agg(F.min("doc_id").alias("leader")),
        ["group"],
    )
    return with_running_totals(
        with_min_id, ["leader", "group", "doc_id"], end=col("size"), position=lit(1)
    )


def _join_ranges(
    df: DataFrame, ranges: Sequence[tuple[int, int]], index_col: str
) -> DataFrame:
    """Inner range join `end` to the disjoint `ranges`, adding the range's index as `index_col`, `low` and `high`."""
    bin_width = max(1, *(high - low + 1 for low, high in ranges))
    bins = [
        (bin_id, range_index, low, high)
        for range_index, (low, high) in enumerate(ranges)
        for bin_id in range(low // bin_width, high // bin_width + 1)
    ]
    bins_df = create_local_dataframe(
        df.sparkSession, bins, f"cell long, {index_col} int, low long, high long"
    )
    joined = df.withColumn("cell", expr(f"end div {bin_width}")).join(
        broadcast(bins_df), "cell"
    )
    return joined.filter(col("end").between(col("low"), col("high")))


class _BoundaryRange(NamedTuple):
    """A range of consecutive group end offsets, of which only the first, the last and the count are known."""

    first: int
    last: int
    ends: int


class _GroupBoundaries:
    """A lazily refined index of group end offsets, which are the valid shard boundaries.

    Within a range that is not fully resolved, any offset is assumed to be a group end and recorded in `guesses`. This
    assumption can only be optimistic, so the best boundaries are optimal once they depend on no guesses. The data
    collected to the driver grows with the number of shards and the logarithm of the data size.
    """

    def __init__(self, groups: DataFrame):
        self._groups = groups
        total, largest, count = groups.agg(
            F.max("end"), F.max("size"), F.count("*")
        ).first()
        self.total = total or 0
        self.largest = largest or 0
        self.guesses: set[int] = set()
        self._margin = _NEARBY_GROUPS * self.total // max(count, 1)
        self._stretches = [
            _BoundaryRange(0, 0, 1),
            _BoundaryRange(0, self.total, count + 1),
        ]

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest group ends at or before, and at or after, `offset`."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._stretches, offset, key=attrgetter("first")) - 1
        first, last, num_ends = self._stretches[index]
        if offset > last:
            return last, self._stretches[index + 1].first
        if first < offset < last:
            if num_ends == 2:
                return first, last
            self.guesses.add(offset)
        return offset, offset

    def look_closer(self) -> None:
        """Subdivide the ranges at and near the offsets in `guesses`, in one pass over the groups."""
        to_refine = set()
        for offset in self.guesses:
            start = bisect_left(
                self._stretches, offset - self._margin, key=attrgetter("last")
            )
            stop = bisect_right(
                self._stretches, offset + self._margin, key=attrgetter("first")
            )
            to_refine.update(
                candidate
                for candidate in self._stretches[start:stop]
                if candidate.ends > 2
            )
        matched_groups = _join_ranges(
            self._groups, [(first, last) for first, last, _ in to_refine], "stretch"
        )
        bucket = expr(f"(end - low) div ((high - low) div {_FAN_OUT} + 1)")
        subranges = (
            matched_groups.groupBy("stretch", bucket)
            .agg(F.min("end"), F.max("end"), F.count("*"))
            .collect()
        )
        self._stretches = sorted(
            {*self._stretches} - to_refine
            | {_BoundaryRange(*row[2:]) for row in subranges}
        )


def _find_minimax_boundaries(group_ends: _GroupBoundaries, shards: int) -> list[int]:
    """Return the `shards + 1` boundary offsets that minimize the maximum shard size."""
    while True:
        capacity = _find_min_capacity(group_ends, shards)
        group_ends.guesses.clear()
        boundaries = _find_balanced_boundaries(group_ends, shards, capacity)
        if not group_ends.guesses:
            return boundaries
        group_ends.look_closer()


def _find_min_capacity(group_ends: _GroupBoundaries, shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(shards):
            offset, _ = group_ends.around(offset + capacity)
        return offset == group_ends.total

    lower_bound = max(group_ends.largest, -(-group_ends.total // shards))
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + group_ends.largest), True, key=is_feasible
    )


def _find_balanced_boundaries(
    group_ends: _GroupBoundaries, shards: int, capacity: int
) -> list[int]:
    """Return balanced boundaries within `capacity`, each clamped between its backward and forward greedy positions."""
    lower_bounds = [group_ends.total]
    for _ in range(shards - 1):
        lower_bounds.append(group_ends.around(lower_bounds[-1] - capacity)[1])
    boundaries = [0]
    for shards_left in range(shards, 0, -1):
        start = boundaries[-1]
        target = start + -(-(group_ends.total - start) // shards_left)
        prev_end, next_end = group_ends.around(target)
        nearest = (
            prev_end
            if prev_end > start and target - prev_end <= next_end - target
            else next_end
        )
        boundaries.append(
            min(
                max(nearest, lower_bounds[shards_left - 1]),
                group_ends.around(start + capacity)[0],
            )
        )
    return boundaries
