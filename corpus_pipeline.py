"""Pipeline that turns raw documents into token IDs for a training data mixture.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns, and every
stage returns an empty result for empty input. See each operator's docstring for how it handles null, blank and
duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.jaccard_join import drop_near_duplicates
from quarterbook.llm.language_id import fit_language_model, filter_by_language
from quarterbook.llm.mixing import assign_cyclic_weights, mix
from quarterbook.llm.piece_lattice import encode_documents
from quarterbook.llm.piece_model import PieceModel
from quarterbook.llm.quality_rules import filter_by_quality
from quarterbook.llm.queries import (
    PIECE_MODEL,
    is_held_out,
    read_documents,
    resolve_tokenizer_path,
)
from quarterbook.storage import materialize, release_scratch_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or have no clear language. Trains on the labelled texts in `sf_dir`."""
    return filter_by_language(
        docs, fit_language_model(read_documents(spark, sf_dir).filter(~is_held_out()))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or do not look like prose."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, 1, ..., so each document appears zero to three times."""
    return mix(docs, assign_cyclic_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and `round_trip`. Null text has no IDs."""
    return encode_documents(docs, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_scratch_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs
