"""Test similar pairs and near-duplicate clusters against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm import components, jaccard_join
from quarterbook.llm.components import find_connected_components
from quarterbook.llm.crowds import compute_centroid_drift
from quarterbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.comparing import assert_same_rows, collect_rows


def expected_similar_pairs(
    rows: list[tuple], threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    """Return the row indices and Jaccard similarity of each pair that meets the threshold."""
    texts = [split_words(row[1]) if row[0] is not None else [] for row in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in texts
    ]
    pairs = (
        (a, b, len(left & right))
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
    )
    scored = (
        (a, b, overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in scored if pair[2] >= threshold]


def expected_classes(rows: list[tuple], **settings) -> list[tuple]:
    edges = expected_similar_pairs(rows, **settings)
    cluster_ids = [row[0] for row in rows]
    while unmerged := [(a, b) for a, b, _ in edges if cluster_ids[a] != cluster_ids[b]]:
        for a, b in unmerged:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(node for edge in edges for node in edge[:2])
    return [(row[0], cluster_ids[i], degrees[i]) for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus with pairs around the threshold, an edit chain, many exact and near duplicates, and a common passage."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(60, 140)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, rng.randint(1, 3)) for text in texts]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += (
        [texts[0]] * 150
        + [texts[0].replace(" ", "\n")]
        + [apply_random_edits(rng, texts[1], 1) for _ in range(150)]
    )
    texts += [
        f"{texts[2]} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(60)
    ]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c", "a b c", "a b c d"]
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts))


@pytest.mark.parametrize("settings", [{}, {"threshold": 0.6, "width": 3}])
def test_clusters_and_degrees_match_brute_force_across_tiles(
    spark, corpus, as_if_large, configure, settings
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    clusters_df = cluster_near_duplicates(
        make_documents(spark, corpus), SimilarityConfig(**settings, tile_shingles=3000)
    )
    assert_same_rows(collect_rows(clusters_df), expected_classes(corpus, **settings))


def test_representative_pairs_cover_all_similar_pairs(spark, corpus):
    pairs_df, members_df = find_similar_pairs(make_documents(spark, corpus))
    representatives = dict(collect_rows(members_df))
    edges = [
        (
            *sorted([representatives[corpus[a][0]], representatives[corpus[b][0]]]),
            jaccard,
        )
        for a, b, jaccard in expected_similar_pairs(corpus)
    ]
    assert all(
        (left_id == right_id) == (jaccard == 1) for left_id, right_id, jaccard in edges
    )
    assert_same_rows(
        collect_rows(pairs_df), list({edge for edge in edges if edge[2] < 1})
    )


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record how many texts each join sends to tile-pair verification."""
    counts = []
    original_verify = jaccard_join._verified

    def verify_spy(docs, candidates, *args):
        counts.append(candidates.selectExpr("explode(partners)").count())
        return original_verify(docs, candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return counts


def test_dense_cluster_is_counted_without_pairwise_verification(spark, texts_sent):
    rng = random.Random(1)
    text = generate_text(rng, 120)
    docs = make_documents(
        spark, enumerate(apply_random_edits(rng, text, 1) for _ in range(3000))
    )
    assert_same_rows(
        collect_rows(cluster_near_duplicates(docs)),
        [(doc_id, 0, 2999) for doc_id in range(3000)],
    )
    assert texts_sent == [0]


def test_loose_cluster_is_deduplicated_without_all_pairs_verification(
    spark, texts_sent
):
    rng = random.Random(2)
    text = generate_text(rng, 120)
    outliers = [apply_random_edits(rng, text, 6) for _ in range(3)]
    rows = list(
        enumerate(
            [*(apply_random_edits(rng, text, 2) for _ in range(400)), text, *outliers]
        )
    )
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(tile_shingles=3000)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {cluster_id for _, cluster_id, _ in expected_classes(rows)}
    )
    assert texts_sent[0] < 3 * len(rows)


@given(st.sets(st.integers(0, 39), max_size=6), st.sampled_from([0.5, 0.8, 1.0]))
def test_small_drifts_imply_similarity_for_any_centroid(perturbation, threshold):
    rng = random.Random(0)
    base_shingles = set(range(30))
    shingle_sets = [
        base_shingles ^ set(rng.sample(range(40), rng.randrange(12))) for _ in range(80)
    ]
    centroid, *arrays = (
        np.array(sorted(shingles), np.uint64)
        for shingles in (base_shingles ^ perturbation, *shingle_sets)
    )
    drifts = [
        compute_centroid_drift(shingles, centroid, threshold) for shingles in arrays
    ]
    for (left, left_drift), (right, right_drift) in combinations(
        zip(shingle_sets, drifts), 2
    ):
        assert (
            left_drift + right_drift >= 1
            or len(left & right) / len(left | right) >= threshold
        )


def test_prefix_depth_is_reduced_until_probes_meet_target_recall(spark):
    def choose_depth(probe_counts: dict[int, int], **settings) -> int:
        rows = [
            ((probe_depth,),)
            for probe_depth, count in probe_counts.items()
            for _ in range(count)
        ]
        representatives_df = spark.createDataFrame(
            rows, "signature struct<probe_depth: long>"
        )
        return jaccard_join._choose_prefix_depth(
            representatives_df, SimilarityConfig(**settings)
        )

    assert choose_depth({8: 100}, recall=0.99) == 8
    assert choose_depth({8: 97, 6: 1, 5: 1, 2: 1}, recall=0.99) == 5
    assert choose_depth({8: 100}) == 6
    with pytest.raises(ValueError, match="cannot reach"):
        choose_depth({}, trees=2)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    clusters = expected_classes(make_edge_case_rows())
    assert_same_rows(collect_rows(cluster_near_duplicates(odd_docs)), clusters)
    cluster_ids = {cluster_id for _, cluster_id, _ in clusters}
    expected = {row for row in collect_rows(odd_docs) if row[0] in cluster_ids}
    assert_same_rows(collect_rows(drop_near_duplicates(odd_docs)), list(expected))
    assert drop_near_duplicates(no_docs).collect() == []


def test_finds_connected_components_across_tasks(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 20)
    nodes = random.Random(0).sample(range(-50, 1000), 500)
    chain, star = nodes[:150], nodes[150:]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *((star[0], leaf) for leaf in star)], "node long, root long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_rows(find_connected_components(edges_df)), expected)
