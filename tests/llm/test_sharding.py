"""Test shard assignment against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarterbook.llm import queries, sharding
from quarterbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents, make_edge_case_rows
from tests.support.comparing import get_query_plan


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    last_shard_sizes = np.where(
        prefix_sums[:, None] >= prefix_sums,
        prefix_sums[:, None] - prefix_sums,
        prefix_sums[-1],
    )
    minimax_sizes = prefix_sums
    for _ in range(num_shards - 1):
        minimax_sizes = np.maximum(minimax_sizes, last_shard_sizes).min(axis=1)
    return minimax_sizes[-1]


def assert_optimal(assignments: list, num_shards: int) -> Counter:
    """Assert that groups are unsplit and ordered, slots are contiguous, and the maximum shard size is minimal."""
    groups = defaultdict(list)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in sorted(
        assignments, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    ):
        assert (
            row.size == len((row.text or "").encode()) + 16
            and 0 <= row.shard < num_shards
        )
        groups[row.text].append(row)
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    shard_ids = [row.shard for group in groups.values() for row in group]
    assert shard_ids == sorted(shard_ids) and all(
        len({row.shard for row in group}) == 1 for group in groups.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [sum(row.size for row in group) for group in groups.values()], num_shards
    )
    return shard_sizes


@pytest.mark.parametrize("shards, fan_out", [(1, 256), (7, 4), (40, 256)])
def test_minimizes_max_shard_size(spark, as_if_large, monkeypatch, shards, fan_out):
    monkeypatch.setattr(sharding, "_FAN_OUT", fan_out)
    monkeypatch.setattr(sharding, "_NEARBY_GROUPS", 1)
    rng = random.Random(shards)
    texts = [f"{i}é" * int(rng.paretovariate(1.5) * 5) for i in range(900)]
    docs = make_documents(spark, enumerate(rng.choices(texts, k=1500)))
    assert (
        len(assert_optimal(assign_shards(docs, shards, carry=["*"]).collect(), shards))
        == shards
    )


def test_balances_remaining_shards_when_one_group_is_oversized(spark, as_if_large):
    docs = make_documents(
        spark, ((doc_id, f"{doc_id * (doc_id % 3 > 0):04d}") for doc_id in range(1500))
    )
    assignments_df = assign_shards(docs, 11, carry=["*"])
    assert sorted(assert_optimal(assignments_df.collect(), 11).values()) == [
        2000
    ] * 10 + [10000]
    assert "Window" not in get_query_plan(assignments_df)


def test_handles_edge_case_rows_and_more_shards_than_groups(odd_docs, no_docs):
    assignments = assign_shards(odd_docs, 40, carry=["*"]).collect()
    assert len(assignments) == len(make_edge_case_rows())
    assert all(
        assignments[0][name] == name for name in CONFLICTING_COLUMNS if name != "size"
    )
    assert_optimal(assignments, 40)
    assert assign_shards(no_docs, 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)


def test_written_shard_contains_all_assigned_rows(spark, tmp_path):
    write_shards(
        make_documents(spark, ((doc_id, f"{doc_id:02d}") for doc_id in range(30))),
        str(tmp_path / "out"),
        3,
    )
    middle_shard = (
        spark.read.parquet(str(tmp_path / "out" / "shard=1")).orderBy("slot").collect()
    )
    assert [(row.slot, row.text) for row in middle_shard] == [
        (slot, f"{slot + 10}") for slot in range(10)
    ]


def test_query_reports_checksum_and_shard_for_each_document(spark, sample_dir):
    texts = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.minimax_shards(spark, sample_dir).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert {(row.shard, row.law, row.grown_shard) for row in rows} == {
        (shard, "bytes", None) for shard in range(40)
    }
