"""Verify similarity within a cluster (`crowd`) of near duplicates without pairwise comparisons.

Take any `c` shingles as a centroid. Two texts missing `m` and `n` of them, with `e` and `f` extra shingles, share at
least `c - m - n` shingles out of at most `c + e + f`. Their Jaccard similarity is thus at least `t` if their drifts sum
to at most 1, where the first text's drift is `(m + t * e) / ((1 - t) * c)`. This takes one exact comparison per text.

The bound holds for any centroid. A better one only verifies more pairs, so it can be computed from a sample.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, when, xxhash64

from quarterbook.llm.shingles import compute_shingle_sets
from quarterbook.llm.words import sized_batches
from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize, release_scratch_tables

_BATCH_BYTES = 2 << 20
# Approximate number of texts sampled from each cluster to compute its centroid.
_CENTROID_SAMPLE_SIZE = 16
# Slightly below 1 so that rounding error cannot cause a false positive.
_MAX_DRIFT = 1 - 1e-9


def group_by_centroid_bound(
    members: DataFrame, threshold: float, width: int, *, pairwise: bool
) -> DataFrame:
    """Given `node`, `crowd` and `text`, return the `node` and `group` of each node close to its cluster's centroid.

    With `pairwise`, every pair in a group meets the similarity threshold. Otherwise, nodes need only be similar to the
    one nearest the centroid, which admits more nodes and is enough to connect them. Clusters with the same centroid
    form one group. Nodes with multiple distinct texts are excluded.
    """

    def compute_drifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, _BATCH_BYTES):
            pairs = zip(compute_shingle_sets(batch["text"], width), batch["centre"])
            drifts = [
                compute_centroid_drift(
                    shingles, np.frombuffer(centroid.as_py(), np.uint64), threshold
                )
                for shingles, centroid in pairs
            ]
            yield batch.select(["node", "group"]).append_column(
                "drift", pa.array(drifts, pa.float64())
            )

    texts = materialize(members.distinct(), "crowds")
    centroids = materialize(_compute_centroids(texts, width), "centres")
    with_centroids = lookup_join(texts, centroids, ["crowd"]).withColumn(
        "group", xxhash64("centre")
    )
    text_drifts = with_centroids.mapInArrow(
        compute_drifts, "node long, group long, drift double"
    )
    drift_if_unique = when(count("*") == 1, F.max("drift")).alias("drift")
    nodes = materialize(
        text_drifts.groupBy("node", "group").agg(drift_if_unique), "drifts"
    )
    release_scratch_tables(texts, centroids)
    if pairwise:
        paired = nodes.withColumn("other_drift", col("drift"))
    else:
        paired = lookup_join(
            nodes,
            nodes.groupBy("group").agg(F.min("drift").alias("other_drift")),
            ["group"],
        )
    return paired.filter(col("drift") + col("other_drift") <= _MAX_DRIFT).select(
        "node", "group"
    )


def compute_centroid_drift(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> float:
    """Return the set's distance from `centroid`, scaled so two sets are similar if their drifts sum to at most 1."""
    overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
    tolerance = (1 - threshold) * len(centroid)
    return (
        (len(centroid) - overlap + threshold * (len(shingles) - overlap)) / tolerance
        if tolerance
        else math.inf
    )


def _compute_centroids(texts: DataFrame, width: int) -> DataFrame:
    """Compute the centroid (`centre`) of each `crowd`: the shingles present in a majority of its sampled texts."""

    def compute_centroid(sample: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            compute_shingle_sets(sample["text"].combine_chunks(), width)
        )
        shingles, doc_counts = np.unique(all_shingles, return_counts=True)
        return pa.table(
            {
                "crowd": sample["crowd"][:1],
                "centre": [shingles[2 * doc_counts > len(sample)].tobytes()],
            }
        )

    with_counts = lookup_join(texts, texts.groupBy("crowd").count(), ["crowd"])
    sample = with_counts.filter(
        pmod(xxhash64("node", "text"), "count") < _CENTROID_SAMPLE_SIZE
    ).select("crowd", "text")
    return sample.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd long, centre binary"
    )
