"""Queries that apply each corpus operator to the full `documents` or `pages` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, coalesce, col, crc32, lit

from quarterbook.errors import ConfigurationError
from quarterbook.llm.bm25_search import build_index, search_index
from quarterbook.llm.jaccard_join import cluster_near_duplicates
from quarterbook.llm.language_id import fit_language_model, identify_languages
from quarterbook.llm.lm_scoring import score_documents
from quarterbook.llm.mixing import assign_cyclic_weights, plan_mix
from quarterbook.llm.piece_lattice import encode_documents
from quarterbook.llm.piece_model import PieceModel
from quarterbook.llm.quality_rules import BASE_RULES, assess_quality
from quarterbook.llm.sharding import assign_shards
from quarterbook.llm.token_files import read_token_files, write_token_files
from quarterbook.llm.url_filter import apply_url_rules
from quarterbook.storage import create_scratch_folder, create_local_dataframe

SHARDS = 40
HITS_PER_QUERY = 10
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language model training as a test set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards of similar byte size, keeping identical texts together."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    sharded = assign_shards(
        read_documents(spark, data_dir), SHARDS, carry=["doc_id", checksum]
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), model
    ).drop("text")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity from the trigram counts of all other documents (leave-one-out)."""
    return score_documents(read_documents(spark, data_dir))


def bm25_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus per query. The queries are documents whose id is divisible by 100."""
    docs = read_documents(spark, data_dir)
    index_dir = create_scratch_folder(spark, "index")
    build_index(docs, index_dir)
    queries = docs.filter(col("doc_id") % 100 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search_index(queries, index_dir, HITS_PER_QUERY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive (`base_failed`), and whether all rules pass."""
    assessed = assess_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        array_join("failed_rules", ";").alias("reasons"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_documents(read_documents(spark, data_dir), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule from `URL_RULES`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return apply_url_rules(
        pages,
        create_local_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        ),
    ).drop("url")


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each one's `start`, `n_tokens` and the CRC-32 of its ids."""
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path,
        end_id=END_OF_DOCUMENT,
        by_word=True,
    )
    encoded_docs = read_token_files(spark, output_dir, packed=True)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled (`taken`) per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_documents(spark, data_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
