"""SentencePiece encoding and decoding, with the segmentation lattice built and searched by Spark.

Each distinct word of the corpus is segmented once: its substrings are joined to the piece table, the resulting edges
are grouped by word, and the Viterbi algorithm runs over them with `aggregate`.

For a unigram vocabulary the highest-scoring path is selected. For a BPE vocabulary all pieces have the same score, and
a transition between two pieces is valid only if no merge across their boundary takes priority. Exactly one path is
valid, and it matches the result of BPE merging, so both model types produce the ids of the `sentencepiece` library.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    exists,
    explode,
    first,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from quarterbook.llm.frames import (
    broadcast_object,
    let,
    repartition_if_small,
    select_texts,
)
from quarterbook.llm.piece_model import Codec, PieceModel
from quarterbook.llm.task_memory import set_default_arrow_batch_bytes, returns_memory
from quarterbook.llm.words import counts_to_offsets, find_word_indices, sized_batches
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.sizes import get_shuffle_partitions
from quarterbook.storage import materialize, create_local_dataframe

_BATCH_BYTES = 2 << 20
_BATCHES_PER_COUNT = 16
_OFFSET_BYTES = 8


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    broadcast_bytes: int = 96 << 20,
    lattice_bytes: int = 8192,
) -> DataFrame:
    """Tokenize each full text, returning `doc_id`, `ids`, `n_tokens` and `round_trip` (whether the ids decode to it).

    The ids of the most frequent words are broadcast, up to `broadcast_bytes`, and the remaining words are resolved by
    a join. The limit does not affect the result. To leave memory for the broadcast, the session's Arrow batch size is
    reduced unless it is already set. A word longer than `lattice_bytes`, such as a long run of one character, has too
    many edges to fit in a row, so the task that encodes its document segments it locally with the same algorithm.

    Null text is treated as empty and has no ids. Only text containing U+2581 fails the round trip, because
    SentencePiece reads that character as a space. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    set_default_arrow_batch_bytes(docs.sparkSession, _BATCH_BYTES)
    texts = repartition_if_small(select_texts(docs))
    codec = model.codec
    word_counts = _count_words(texts, codec).filter(length("word") <= lattice_bytes)
    lexicon = materialize(segment_words(word_counts, model), "lexicon")
    frequent_words, is_complete = _select_most_frequent_words(lexicon, broadcast_bytes)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        frequent_words.select("word", "ids").toArrow().combine_chunks()
    )
    model_bc = broadcast_object(docs.sparkSession, model)
    if not is_complete:
        texts = _with_rare_words(texts, lexicon, lexicon_bc, codec)

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, _BATCH_BYTES):
            words = codec.split(batch["text"])
            packed_ids = _lookup_packed_ids(words.vocabulary, lexicon_bc.value)
            if not is_complete:
                rare_lexicon = pa.Table.from_struct_array(batch["rare"].flatten())
                packed_ids = pc.coalesce(
                    packed_ids, _lookup_packed_ids(words.vocabulary, rare_lexicon)
                )
            if packed_ids.null_count:
                long_word_ids = map(
                    model_bc.value.walk,
                    words.vocabulary.filter(packed_ids.is_null()).to_pylist(),
                )
                packed_ids = pc.replace_with_mask(
                    packed_ids, packed_ids.is_null(), pa.array(long_word_ids)
                )
            ids = words.joined(_unpack_id_lists(packed_ids, codec.id_type))
            n_tokens = pc.list_value_length(ids).cast(pa.int64())
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    "round_trip": round_trip,
                }
            )

    return texts.mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into the `text` column. Null stays null, unknown ids become ` ⁇ `, and invalid UTF-8 becomes U+FFFD."""
    codec = model.codec

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_docs.withColumn("text", decode(col("ids").cast("array<int>")))


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each distinct non-empty binary `word`, returning its total `uses` and its `ids` packed as bytes."""
    num_partitions = get_shuffle_partitions(words.sparkSession)
    partitioned = words.withColumn(
        "task", pmod(F.hash("word"), lit(num_partitions))
    ).repartitionById(num_partitions, "task")
    # Give each word a surrogate key within its partition, so that its many edges need not each carry the word.
    distinct_words = partitioned.groupBy("task", "word").agg(
        F.sum("uses").alias("uses")
    )
    distinct_words = distinct_words.withColumn("word_no", monotonically_increasing_id())

    max_piece_len = model.longest
    id_width = model.codec.id_type.itemsize
    rows = (
        piece._replace(id=piece.id.to_bytes(id_width, "little"))
        for piece in model.pieces
    )
    pieces = create_local_dataframe(
        words.sparkSession,
        rows,
        "piece binary, id binary, score double, rank int, closes array<int>",
    )
    substrings = (
        distinct_words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start",
            explode(
                sequence(greatest(col("end") - max_piece_len, lit(0)), col("end") - 1)
            ),
        )
        .withColumn(
            "piece", substring("word", col("start") + 1, col("end") - col("start"))
        )
    )
    # The piece table is bounded by the vocabulary size. Broadcasting it also keeps each word's edges in its partition.
    edges = substrings.join(broadcast(pieces), "piece").select(
        "word_no",
        "task",
        "uses",
        when(col("end") == 1, col("word")).alias("word"),
        struct("end", "start", "score", "rank", "id", "closes").alias("edge"),
    )
    lattices = edges.groupBy("word_no", "task").agg(
        first("word", ignorenulls=True).alias("word"),
        first("uses").alias("uses"),
        collect_list("edge").alias("edges"),
    )
    return lattices.select(
        "word",
        "uses",
        let(sort_array("edges"), lambda x: _best_path(x, max_piece_len)).alias("ids"),
    )


def _best_path(edges: Column, max_piece_len: int) -> Column:
    """Return the packed ids of the Viterbi path over `edges`, which must be sorted by `end` and then `start`.

    The aggregation visits each end offset and keeps the best paths to the last `max_piece_len` offsets, latest first.
    """

    def make_path(score: Column, ids: Column, last_edge: Column) -> Column:
        return struct(score.alias("score"), ids.alias("ids"), last_edge.alias("last"))

    def run_viterbi(edge_offsets: Column) -> Column:
        def get_edges_ending_in(low: Column, high: Column) -> Column:
            """Return the edges that end in (`low`, `high`], excluding the single-byte edge that ends at `high`."""
            return F.slice(
                edges, edge_offsets[low] + 1, edge_offsets[high] - edge_offsets[low] - 1
            )

        def has_conflicting_merge(
            prev_edge: Column, edge: Column, end: Column
        ) -> Column:
            """Check whether a piece spanning the two edges' boundary would form before either of its ends is merged."""

            def merges_first(boundary: Column, candidate: Column) -> Column:
                right_unmerged = (
                    candidate["rank"] <= edge["closes"][candidate["end"] - boundary]
                )
                left_unmerged = candidate["rank"] < get(
                    prev_edge["closes"], candidate["start"] - prev_edge["start"]
                )
                return (candidate["start"] < boundary) & right_unmerged & left_unmerged

            return let(
                edge["start"],
                lambda pos: exists(
                    get_edges_ending_in(pos, end), lambda x: merges_first(pos, x)
                ),
            )

        def advance(paths: Column, end: Column) -> Column:
            def extend_path(prefix: Column, edge: Column) -> Column:
                return make_path(
                    prefix["score"] + edge["score"],
                    concat(prefix["ids"], edge["id"]),
                    edge,
                )

            def relax_edge(best: Column, edge: Column) -> Column:
                prefix = paths[end - edge["start"] - 1]
                is_no_better = best["score"] >= prefix["score"] + edge["score"]
                is_invalid = (edge["start"] > 0) & has_conflicting_merge(
                    prefix["last"], edge, end
                )
                return when(is_no_better | is_invalid, best).otherwise(
                    extend_path(prefix, edge)
                )

            def relax_byte_edge(best: Column) -> Column:
                """Relax the single-byte edge. It is always valid: if no longer piece can end here, it stays unmerged."""
                prefix = paths[0]
                edge = edges[edge_offsets[end] - 1]
                return when(
                    best["score"] >= prefix["score"] + edge["score"], best
                ).otherwise(extend_path(prefix, edge))

            best = aggregate(
                get_edges_ending_in(end - 1, end),
                _null_element(paths),
                relax_edge,
                relax_byte_edge,
            )
            return concat(
                F.array(best),
                when(end < max_piece_len, paths).otherwise(
                    F.slice(paths, 1, max_piece_len - 1)
                ),
            )

        ends = sequence(lit(1), F.size(edge_offsets) - 1)
        return aggregate(
            ends, F.array(make_path(lit(0.0), lit(b""), _null_element(edges))), advance
        )[0]["ids"]

    # Every byte is a piece and sorts last among edges with the same end, so this finds the cumulative count per end.
    def is_edge_offset(count: Column) -> Column:
        return (count == 0) | (edges[count - 1]["end"] - edges[count - 1]["start"] == 1)

    return let(F.filter(sequence(lit(0), F.size(edges)), is_edge_offset), run_viterbi)


def _null_element(array: Column) -> Column:
    """Return a null of the array's element type."""
    return get(array, -1)


def _count_words(texts: DataFrame, codec: Codec) -> DataFrame:
    """Return partial word counts (`word`, `uses`), pre-aggregated over a few batches at a time, so words may repeat."""

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            codec.split(batch["text"]) for batch in sized_batches(batches, _BATCH_BYTES)
        )
        batch_counts = (
            pa.table({"word": words.vocabulary, "uses": np.bincount(words.codes)})
            for words in tokenized
        )
        while chunk := list(islice(batch_counts, _BATCHES_PER_COUNT)):
            partial_counts = (
                pa.concat_tables(chunk)
                .group_by("word", use_threads=False)
                .aggregate([("uses", "sum")])
            )
            yield from partial_counts.rename_columns({"uses_sum": "uses"}).to_batches()

    return texts.select("text").mapInArrow(count, "word binary, uses long")


def _select_most_frequent_words(
    lexicon: DataFrame, byte_budget: int
) -> tuple[DataFrame, bool]:
    """Return the most frequent words that fit in `byte_budget`, and whether they cover the whole lexicon."""
    frequency_bucket = floor(log2("uses"))
    sizes = (
        lexicon.groupBy(frequency_bucket)
        .agg(F.sum(length("word") + length("ids") + _OFFSET_BYTES))
        .collect()
    )
    for bucket, size in sorted(sizes, reverse=True):
        if (byte_budget := byte_budget - size) < 0:
            return lexicon.filter(frequency_bucket > bucket), False
    return lexicon, True


def _with_rare_words(
    texts: DataFrame, lexicon: DataFrame, lexicon_bc: Broadcast, codec: Codec
) -> DataFrame:
    """Add `rare`: the `word` and `ids` of each word missing from `lexicon_bc`. Texts with equal hashes share a list."""

    @returns_memory
    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, _BATCH_BYTES):
            words = codec.split(batch["text"])
            is_rare = (
                find_word_indices(words.vocabulary, lexicon_bc.value["word"]) < 0
            )[words.codes]
            hashes = batch["hash"].take(words.owners()[is_rare])
            rare_words = words.vocabulary.take(words.codes[is_rare])
            yield pa.record_batch({"hash": hashes, "word": rare_words})

    hashed_texts = texts.withColumn("hash", xxhash64("text"))
    lookup_keys = hashed_texts.mapInArrow(
        find_rare_words, "hash long, word binary"
    ).distinct()
    rare_by_hash = (
        lookup_keys.join(lexicon, "word")
        .groupBy("hash")
        .agg(collect_list(struct("word", "ids")).alias("rare"))
    )
    return lookup_join(hashed_texts, rare_by_hash, ["hash"], "left")


def _lookup_packed_ids(words: pa.Array, lexicon: pa.Table) -> pa.Array:
    """Return the packed ids of each word, or null if it is not in `lexicon`."""
    indices = find_word_indices(words, lexicon["word"])
    return lexicon["ids"].take(pa.array(indices, mask=indices < 0)).combine_chunks()


def _unpack_id_lists(packed_ids: pa.Array, id_type: np.dtype) -> pa.ListArray:
    offsets = (
        counts_to_offsets(pc.binary_length(packed_ids).to_numpy()) // id_type.itemsize
    )
    ids = np.frombuffer(packed_ids.buffers()[2] or b"", id_type, offsets[-1])
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
