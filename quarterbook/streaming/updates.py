"""Streaming versions of the steps that differ from batch. A micro-batch's cost is proportional to its own input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from quarterbook import storage
from quarterbook.functions.money import sum_amounts
from quarterbook.operators import consolidation
from quarterbook.operators.moments import MOMENT_COLUMNS, with_moments
from quarterbook.operators.summary import named_operators, summarize
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.sizes import fits_broadcast
from quarterbook.sources.archives import unpack, filter_zip_files
from quarterbook.streaming.combining import preaggregate_batches


def filter_new_archives(archives: DataFrame, ingested_path: str) -> DataFrame:
    """Return the archives not yet marked as ingested in the `build_ingestion_entries` output at `ingested_path`."""
    spark = archives.sparkSession
    if not storage.exists(spark, f"{ingested_path}/kind=archive"):
        return archives
    markers = (
        spark.read.schema("archive_path string, kind string")
        .parquet(ingested_path)
        .filter("kind = 'archive'")
    )
    return lookup_join(
        archives, markers.select("archive_path"), ["archive_path"], "left_anti"
    )


def build_ingestion_entries(archives: DataFrame) -> DataFrame:
    """Build the ingestion rows, tagged by `kind`: each `line`, each `reject`, and a marker per ingested `archive`.

    They share one table so that all three kinds are committed atomically.
    """
    unpacked = unpack(archives).withColumn(
        "kind", when(col("reason").isNull(), "line").otherwise("reject")
    )
    markers = filter_zip_files(archives).select(
        "archive_path", "landed_at", lit("archive").alias("kind")
    )
    return unpacked.unionByName(markers, allowMissingColumns=True)


def deduplicate_nonzero_lines(staged: DataFrame) -> DataFrame:
    """Emit the first occurrence of each non-zero line.

    Deduplication state is never evicted, so it stores each line's 32-byte SHA-256 digest instead of its text.
    """
    lines = consolidation.filter_staged_files(staged).filter(consolidation.is_nonzero())
    digest = unhex(sha2(to_json(struct(*consolidation.LINE_KEY_COLUMNS)), 256))
    deduplicated = (
        preaggregate_batches(lines, consolidation.LINE_KEY_COLUMNS)
        .withColumn("digest", digest)
        .dropDuplicates(["digest"])
    )
    return consolidation.with_dates(deduplicated.drop("digest"))


def compute_running_state_totals(
    expenses: DataFrame, operators: DataFrame
) -> DataFrame:
    """Compute the line count, total amount and exact distinct operator count per state (`uf`) and period.

    Streaming does not support distinct counts, and a set of operators per state would grow without bound in one row.
    Instead, deduplication emits a marker when an operator first appears in a period, and the markers are counted in
    the same aggregation as the amounts.
    """
    filing_keys = ["registro_ans", "trimestre"]
    amounts = preaggregate_batches(
        with_moments(expenses), filing_keys, ["line_count", "amount_sum"]
    )
    first_seen = (
        preaggregate_batches(expenses, filing_keys)
        .dropDuplicates(filing_keys)
        .withColumn("first_seen", lit(True))
    )
    events = amounts.unionByName(first_seen, allowMissingColumns=True)
    grouped = lookup_join(
        events, operators.select("registro_ans", "uf"), ["registro_ans"]
    ).groupBy("uf", "trimestre")
    return grouped.agg(
        F.sum("line_count").alias("line_count"),
        sum_amounts("amount_sum").alias("despesas_totais"),
        count("first_seen").alias("qtd_operadoras"),
    )


def compute_running_summary(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Summarize by operator name and `uf`. State is four exact sums per row, so results do not depend on batching."""
    lines = with_moments(expenses)
    operator_lookup = named_operators(operators)
    if fits_broadcast(operator_lookup):
        joined = lines.join(broadcast(operator_lookup), "registro_ans")
    else:
        joined = preaggregate_batches(lines, ["registro_ans"], MOMENT_COLUMNS).join(
            operator_lookup.hint("merge"), "registro_ans"
        )
    return summarize(joined).drop("line_count")
