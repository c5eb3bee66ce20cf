"""Find connected components in similarity graphs, which consist of many small, dense clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from quarterbook.llm.words import find_run_starts
from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize, release_scratch_tables

_EDGES_IN_MEMORY = 1_000_000


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in `0 .. n_nodes - 1` to the lowest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `(node, root)` edges to one row per non-root node, where `root` is the lowest node in its component.

    In each iteration, every task contracts its edges into star graphs, then each node is repointed to its root's root.
    Edges are partitioned by their higher endpoint, so the centre of a large star does not become a hot key.
    """
    previous_outputs = []
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            partitioned.mapInArrow(
                _contract_to_stars, "node long, root long"
            ).distinct(),
            "edges",
        )
        release_scratch_tables(*previous_outputs)
        previous_outputs = [edges]
        endpoints = edges.select(
            posexplode(array("root", "node")).alias("has_root", "end")
        )
        degrees = endpoints.groupBy("end").agg(
            F.max("has_root").alias("has_root"), count("*").alias("degree")
        )
        if degrees.filter("has_root = 1 and degree > 1").isEmpty():
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "higher")
        edges = lookup_join(edges, parents, ["root"], "left").select(
            "node", coalesce("higher", "root").alias("root")
        )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.stack(pa.concat_batches(edge_batches).columns), return_inverse=True
        )
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    buffer = []
    for batch in batches:
        last_node_start = find_run_starts(batch["node"].to_numpy())[-1]
        if last_node_start and sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
            # Flush at a node boundary so that each node's edges stay together and all its roots are merged.
            yield build_star_edges([*buffer, batch[:last_node_start]])
            buffer, batch = [], batch[last_node_start:]
        buffer.append(batch)
    if buffer:
        yield build_star_edges(buffer)
