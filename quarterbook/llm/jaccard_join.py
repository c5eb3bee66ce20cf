"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).

1. Documents with identical shingle sets are exact duplicates, and the lowest id is their canonical id.
2. Each tree in the forest is a sorted list of labels, one per text. A branch (an LSH bucket) at a given depth is a run
   of labels that share a prefix of that length.
3. Starting at the leaves, the prefix is shortened until the target recall is reached. Recall is measured on the corpus
   itself: each text has a probe, a shingle subset that just meets the threshold, which must land in the same branch.
4. Candidates in a hot bucket are compared exactly with its centroid. Those close to it are guaranteed to be linked
   (see `crowds`) and skip pairwise comparison, so a large group of near duplicates takes linear time.
5. All other texts that share a branch are compared exactly. They are partitioned into tiles of bounded size, two tiles
   per task, and a text is shuffled only to the tiles or guaranteed groups that contain one of its candidates.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quarterbook.llm.components import find_connected_components, find_local_roots
from quarterbook.llm.crowds import group_by_centroid_bound
from quarterbook.llm.frames import (
    repartition_if_small,
    select_texts,
    unpack_row_struct,
    row_as_struct,
)
from quarterbook.llm.shingles import (
    DIGIT_BITS,
    LABEL_DIGITS,
    MinHasher,
    jaccard_matrix,
    compute_shingle_sets,
)
from quarterbook.llm.words import counts_to_offsets, find_run_starts, sized_batches
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.sizes import get_shuffle_partitions
from quarterbook.storage import (
    materialize,
    release_scratch_tables,
    create_local_dataframe,
)

_BATCH_BYTES = 4 << 20
# Every text counts as at least 1 / _TILE_TEXTS of a tile, since a tile's cost also grows with its number of pairs.
_TILE_TEXTS = 512
# Texts that share an anchor form a hot bucket if they fill more than this many tiles.
_HOT_BUCKET_TILES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and LSH forest search parameters.

    threshold: minimum Jaccard similarity for two texts to be linked.
    width: number of words per shingle. Words are split on ASCII whitespace and are not normalized.
    recall: minimum recall for pairs exactly at the threshold. More similar pairs are missed far less often.
    trees: number of trees. More trees reach the target recall at a longer prefix, giving fewer false positives.
    tile_shingles: approximate number of shingles per tile.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9998
    trees: int = 32
    tile_shingles: int = 400_000
    seed: int = 0

    def __post_init__(self):
        if (
            not (0 < self.threshold <= 1 and 0 < self.recall < 1)
            or min(self.width, self.trees, self.tile_shingles) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1] and recall in (0, 1), and the sizes must be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster as `class_id`, and the number of other similar rows as `n_links`.

    A cluster is a connected component of the similarity graph, identified by its lowest id. Links are counted during
    verification and never materialized, so a group of n near duplicates does not produce n * n rows.

    A text shorter than the shingle width is a single shingle. A null or blank text has no shingles and forms its own
    cluster. Repeated rows count as duplicates, and different texts with the same id share their cluster and links.
    Rows with a null id get a null cluster. Other columns are ignored, and empty input returns an empty result.
    """
    return _compute_clusters(docs, similarity, count_links=True)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar canonical pairs (`low_id`, `high_id`, `jaccard`) and a mapping from `doc_id` to `original_id`.

    This emits every pair, so prefer `cluster_near_duplicates` for large groups of near duplicates. Edge cases are
    handled the same way; rows with a null id or no shingles are excluded from both results.
    """
    signatures, canonical_docs = _compute_signatures(docs, similarity)
    id_mapping = lookup_join(
        signatures.select("doc_id", "digest"),
        canonical_docs.select("digest", "node"),
        ["digest"],
    )
    candidates = _assign_tiles(
        _assign_anchors(canonical_docs, similarity), _empty_groups(docs), similarity
    ).join(_count_copies(canonical_docs), "node")
    pairs = _verified(
        docs,
        candidates,
        similarity,
        _links_to_pairs,
        "low_id long, high_id long, jaccard double",
    )
    return pairs, id_mapping.selectExpr("doc_id", "node as original_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each cluster to the one row with the lowest id, unchanged. Rows with a null id are kept."""
    linked_docs = (
        _compute_clusters(docs, similarity, count_links=False)
        .filter("n_links > 0")
        .groupBy("doc_id", "class_id")
        .count()
    )
    duplicates = materialize(
        linked_docs.filter("doc_id != class_id or count > 1"), "duplicates"
    )
    rows = docs.select(col("doc_id").cast("long"), row_as_struct())
    deduplicated = lookup_join(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup_join(rows, repeated_ids, ["doc_id"], "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return unpack_row_struct(deduplicated)


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, *, count_links: bool
) -> DataFrame:
    """Cluster documents. Without `count_links`, fewer pairs are compared and `n_links` only shows if links exist."""
    signatures, canonical_docs = _compute_signatures(docs, similarity)
    nodes = _assign_anchors(canonical_docs, similarity)
    copy_counts = _count_copies(canonical_docs)
    groups = _find_guaranteed_groups(docs, nodes, similarity, pairwise=count_links)
    candidates = _assign_tiles(nodes, groups, similarity).join(copy_counts, "node")
    verified_links = _verified(
        docs,
        candidates,
        similarity,
        _summarize_links,
        "node long, root long, links long",
    )
    link_summaries = materialize(
        verified_links.unionByName(_count_guaranteed_links(groups, copy_counts)),
        "links",
    )
    roots = find_connected_components(
        link_summaries.filter("node != root").select("node", "root")
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        canonical_docs.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .fillna({"links": 0})
    )
    clusters = clusters.selectExpr(
        "digest", "coalesce(root, node) as root", "links + copies - 1 as n_links"
    )
    rows = lookup_join(
        signatures.select("doc_id", "digest"),
        clusters.filter("n_links > 0"),
        ["digest"],
        "left",
    )
    return rows.selectExpr(
        "doc_id",
        "coalesce(root, doc_id) as class_id",
        "coalesce(n_links, 0) as n_links",
    )


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle `digest`, and one row per digest with `node` (lowest id), `copies` and `signature`."""
    hasher = MinHasher(similarity.trees, similarity.seed)

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.width)
            # A set's MinHash is the element-wise minimum over its probe and the rest, so the probe adds no hashing.
            splits = (
                np.split(shingles, [math.ceil(len(shingles) * similarity.threshold)])
                for shingles in shingle_sets
            )
            minima = np.array(
                [[hasher.minima(probe), hasher.minima(rest)] for probe, rest in splits]
            )
            digits = hasher.digits(minima.min(axis=1))
            probe_digits = hasher.digits(minima[:, 0])
            labels = digits.view(">i8").astype(np.int64).ravel()
            columns = {
                "doc_id": batch["doc_id"],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "size": [len(shingles) for shingles in shingle_sets],
                "labels": pa.ListArray.from_arrays(
                    counts_to_offsets([similarity.trees] * len(shingle_sets)), labels
                ),
                "probe_depth": np.logical_and.accumulate(digits == probe_digits, axis=2)
                .sum(axis=2)
                .max(axis=1),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, digest binary, size long, labels array<long>, probe_depth long"
    )
    signatures = repartition_if_small(select_texts(docs)).mapInArrow(
        minhash_batches, schema
    )
    is_valid = col("doc_id").isNotNull() & (col("size") > 0)
    signatures = materialize(
        signatures.withColumn("digest", when(is_valid, col("digest"))), "signatures"
    )
    signature = first(struct("size", "labels", "probe_depth")).alias("signature")
    canonical_docs = signatures.dropna(subset="digest").groupBy("digest")
    canonical_docs = canonical_docs.agg(
        F.min("doc_id").alias("node"), count("*").alias("copies"), signature
    )
    return signatures, materialize(canonical_docs, "originals")


def _count_copies(canonical_docs: DataFrame) -> DataFrame:
    return canonical_docs.groupBy("node").agg(F.sum("copies").alias("copies"))


def _choose_prefix_depth(
    canonical_docs: DataFrame, similarity: SimilarityConfig
) -> int:
    """Return the longest prefix that meets the target recall both empirically and in theory, as probes may be few."""
    probe_counts = dict(
        canonical_docs.groupBy("signature.probe_depth").count().collect()
    )
    matched_probes = 0
    for depth in range(LABEL_DIGITS, 0, -1):
        matched_probes += probe_counts.get(depth, 0)
        expected_recall = 1 - (1 - similarity.threshold**depth) ** similarity.trees
        if (
            expected_recall >= similarity.recall
            and matched_probes >= similarity.recall * sum(probe_counts.values())
        ):
            return depth
    raise ValueError(
        f"{similarity.trees} trees cannot reach a recall of {similarity.recall}"
    )


def _find_shared_branches(canonical_docs: DataFrame, depth: int) -> DataFrame:
    """Return `node`, `branch` and `anchor` (the branch's lowest node in the batch) for leaves that may share a branch.

    The trees are range-partitioned, so a large branch spans tasks. A branch at a batch boundary may continue past it.
    """

    def filter_shared_branches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_run_starts(batch["branch"].to_numpy())
            sizes = np.diff(starts, append=batch.num_rows)
            is_shared = sizes > 1
            is_shared[[0, -1]] = True
            anchors = np.repeat(
                np.minimum.reduceat(batch["node"].to_numpy(), starts), sizes
            )
            yield batch.append_column("anchor", pa.array(anchors)).filter(
                np.repeat(is_shared, sizes)
            )

    leaves = canonical_docs.select(
        "node", "signature.size", posexplode("signature.labels").alias("tree", "label")
    )
    branch = xxhash64(
        "tree", shiftright("label", DIGIT_BITS * (LABEL_DIGITS - depth))
    ).alias("branch")
    trees = leaves.orderBy("tree", "label", "node").select("node", "size", branch)
    return materialize(
        trees.mapInArrow(
            filter_shared_branches, "node long, size long, branch long, anchor long"
        ),
        "branches",
    )


def _assign_anchors(
    canonical_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate `node` with its `branches`, their lowest node as `anchor`, and its tile usage as `fill`."""
    leaves = _find_shared_branches(
        canonical_docs, _choose_prefix_depth(canonical_docs, similarity)
    )
    anchors = leaves.groupBy("branch").agg(
        F.min("anchor").alias("lowest"), F.max("anchor").alias("highest")
    )
    tile_usage = greatest(
        F.max("size"), lit(math.ceil(similarity.tile_shingles / _TILE_TEXTS))
    )
    nodes = lookup_join(
        leaves, anchors.filter("lowest < highest"), ["branch"], "left"
    ).groupBy("node")
    nodes = nodes.agg(
        F.min(coalesce("lowest", "anchor")).alias("anchor"),
        least(tile_usage, lit(similarity.tile_shingles)).alias("fill"),
        collect_set("branch").alias("branches"),
    )
    nodes = materialize(nodes, "candidates")
    release_scratch_tables(leaves)
    return nodes


def _empty_groups(docs: DataFrame) -> DataFrame:
    return create_local_dataframe(docs.sparkSession, [], "node long, group long")


def _find_guaranteed_groups(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, *, pairwise: bool
) -> DataFrame:
    """Return `node` and `group` for hot bucket members that are guaranteed to be linked within their group."""
    bucket_sizes = nodes.groupBy("anchor").agg(F.sum("fill").alias("fill"))
    hot_anchors = bucket_sizes.filter(
        col("fill") > _HOT_BUCKET_TILES * similarity.tile_shingles
    ).select("anchor")
    if hot_anchors.isEmpty():
        return _empty_groups(docs)
    hot_bucket_nodes = lookup_join(
        nodes, hot_anchors, ["anchor"], "left_semi"
    ).selectExpr("node", "anchor as crowd")
    members = lookup_join(
        select_texts(docs).toDF("node", "text"), hot_bucket_nodes, ["node"]
    )
    return group_by_centroid_bound(
        members, similarity.threshold, similarity.width, pairwise=pairwise
    )


def _count_guaranteed_links(groups: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Summarize guaranteed groups like `_summarize_links`: each node links to all rows of its group's other nodes."""
    members = groups.join(copy_counts, "node")
    totals = members.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return lookup_join(members, totals, ["group"]).selectExpr(
        "node", "root", "rows - copies as links"
    )


def _assign_tiles(
    nodes: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node` that needs verification with its `tile` and `partners`, the tiles to compare it against.

    Nodes that share an anchor are likely candidate pairs, so they are tiled together. A guaranteed group gets its own
    `span` of tiles, which are not compared with each other and appear as a single entry in a branch's list.
    """
    is_guaranteed = col("group").isNotNull()
    first_tile = col("first")
    # Halve the hash so that adding a tile offset cannot overflow.
    base_tile_id = shiftright(xxhash64(coalesce("group", "anchor"), is_guaranteed), 1)
    nodes = nodes.join(groups, "node", "left").withColumn("first", base_tile_id)
    tile_counts = nodes.groupBy("first").agg(
        ceil(F.sum("fill") / similarity.tile_shingles).alias("tiles")
    )
    with_tile_counts = lookup_join(
        nodes, tile_counts.filter("tiles > 1"), ["first"], "left"
    ).fillna({"tiles": 1})
    tile = (first_tile + pmod(xxhash64("node"), "tiles")).alias("tile")
    span = when(
        is_guaranteed, struct(first_tile, (first_tile + col("tiles") - 1).alias("last"))
    ).alias("span")
    assignments = with_tile_counts.withColumn("branch", explode("branches")).select(
        "node", tile, span, "branch"
    )
    return _with_partner_tiles(materialize(assignments, "tiles"))


def _with_partner_tiles(assignments: DataFrame) -> DataFrame:
    """Collect the tiles and spans in each node's branches as `partners`, including its own tile but not its span."""
    is_ungrouped = col("span").isNull()
    branch_tiles = assignments.groupBy("branch").agg(
        collect_set(when(is_ungrouped, col("tile"))).alias("tiles"),
        collect_set("span").alias("spans"),
    )
    joined = lookup_join(
        assignments,
        branch_tiles.filter("size(tiles) + size(spans) > 1"),
        ["branch"],
        "left",
    )
    tiles = array_union(
        array_compact(array(when(is_ungrouped, col("tile")))),
        flatten(collect_list("tiles")),
    )
    spans = array_except(flatten(collect_list("spans")), array("span"))
    partners = concat(
        tiles,
        flatten(transform(spans, lambda span: sequence(span["first"], span["last"]))),
    )
    nodes = joined.groupBy("node", "tile", "span").agg(partners.alias("partners"))
    return nodes.filter(size("partners") > 0).drop("span")


class _ShingledText(NamedTuple):
    meeting: tuple[int, int]
    tile: int
    node: int
    copies: int
    shingles: np.ndarray


class _VerifiedLinks(NamedTuple):
    """Verified links for one tile pair. `left` and `right` are indices into `nodes` and `copies`."""

    nodes: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _verified(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[[_VerifiedLinks], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Verify candidates by tile pair and apply `report` to the links. Any two texts are compared at most once."""
    texts = lookup_join(select_texts(docs).toDF("node", "text"), candidates, ["node"])
    pair_keys = [
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
    ]
    replicated = texts.withColumn("other", explode("partners")).select(
        *pair_keys, "tile", "node", "copies", "text"
    )
    partitioned = replicated.repartition(
        get_shuffle_partitions(docs.sparkSession), "low", "high"
    )

    def shingle_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[_ShingledText]:
        for batch in sized_batches(batches, _BATCH_BYTES):
            low, high, *columns = (
                batch[name].to_pylist()
                for name in ("low", "high", "tile", "node", "copies")
            )
            yield from map(
                _ShingledText,
                zip(low, high),
                *columns,
                compute_shingle_sets(batch["text"], similarity.width),
            )

    def verify_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_pair_texts in groupby(
            shingle_texts(batches), attrgetter("meeting")
        ):
            if links := _compare_tiles(list(tile_pair_texts), similarity.threshold):
                yield pa.record_batch(report(links))

    return (
        partitioned.distinct()
        .sortWithinPartitions("low", "high", "tile", "node")
        .mapInArrow(verify_tile_pairs, schema)
    )


def _compare_tiles(
    texts: list[_ShingledText], threshold: float
) -> _VerifiedLinks | None:
    """Return the links within one tile or between two tiles, or None if there is nothing to compare."""
    low, high = texts[0].meeting
    left_sets = [text.shingles for text in texts if text.tile == low]
    right_sets = [text.shingles for text in texts[len(left_sets) :]]
    if len(texts) < 2 or (low != high and not (left_sets and right_sets)):
        return None
    similarities = jaccard_matrix(left_sets, right_sets)
    left, right = np.nonzero(similarities >= threshold)
    nodes, copies = np.array([(text.node, text.copies) for text in texts]).T
    return _VerifiedLinks(
        nodes,
        copies,
        left,
        right + (len(left_sets) if right_sets else 0),
        similarities[left, right],
    )


def _summarize_links(links: _VerifiedLinks) -> dict[str, np.ndarray]:
    """Return each linked node, the `root` of its local connected component, and the number of rows it links to."""
    nodes, copies, left, right, _ = links
    counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return {
        "node": nodes[counts > 0],
        "root": roots[counts > 0],
        "links": counts[counts > 0].astype(np.int64),
    }


def _links_to_pairs(links: _VerifiedLinks) -> dict[str, np.ndarray]:
    low, high = np.sort([links.nodes[links.left], links.nodes[links.right]], axis=0)
    return {"low_id": low, "high_id": high, "jaccard": links.jaccard}
