"""Incremental jobs. Each processes the files that arrived since its last run with the same `output`, then stops.

Progress and state are checkpointed in `output`, so an interrupted run resumes without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from quarterbook.operators.consolidation import get_latest_balances
from quarterbook.operators.enrichment import ENRICHED_COLUMNS, enrich, cast_line_types
from quarterbook.operators.validation import with_validation_status
from quarterbook.plans.inputs import read_lines_and_nonempty_registry
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.sources.archives import stream_archive_folder
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.streaming import updates
from quarterbook.streaming.running import append_available, upsert_available
from quarterbook.workspace import Workspace


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    archive_dir: str | None = None
) -> DataFrame:
    """Unpack each new archive once into an append-only table of raw ledger lines, recording any rejects.

    Archives are deduplicated by path, so one ingested by an earlier run is skipped if it is redelivered.
    Returns every archive ingested so far, including corrupt ones, with its member and line counts.
    """
    workspace = Workspace(spark, output)
    if archive_dir:
        archives = stream_archive_folder(
            spark, archive_dir, workspace.arrivals("archives")
        )
    else:
        archives = stream_table(spark, data_dir, "statement_archives")
    entries = updates.build_ingestion_entries(
        updates.filter_new_archives(archives, workspace.growing_table("ingested"))
    )
    ingested = append_available(entries, workspace, "ingested", "kind")

    is_line = col("kind") == "line"
    member_stats = ingested.groupBy("archive_path", "member_name").agg(
        count_if(is_line).alias("line_count"),
        count_if(is_line & col("vl_saldo_final").isNull()).alias("null_amounts"),
    )
    return member_stats.groupBy("archive_path").agg(
        count_if(col("line_count") > 0).alias("member_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("null_amounts").alias("null_amounts"),
    )


def stream_consolidate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append newly staged lines to a consolidated table, dropping duplicates regardless of how late they arrive."""
    lines = updates.deduplicate_nonzero_lines(
        stream_table(spark, data_dir, "staged_lines")
    )
    return append_available(lines, Workspace(spark, output), "consolidated")


def stream_latest_balances(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the most recently staged amount per operator, account and period, even if files arrive out of order."""
    balances = get_latest_balances(stream_table(spark, data_dir, "staged_lines"))
    workspace = Workspace(spark, output)
    return upsert_available(balances, workspace, "balances", workspace.balances)


def stream_enrich_validate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Enrich new consolidated lines from the current registry, validate them and write them to an append-only table.

    Fails before starting the stream if the registry is empty.
    """
    batch_lines, registry = read_lines_and_nonempty_registry(spark, data_dir)
    skewed_keys = FrequentKeys(cast_line_types(batch_lines), ["registro_ans"])
    validated = with_validation_status(
        enrich(
            stream_table(spark, data_dir, "consolidated_lines"), registry, skewed_keys
        )
    )
    result = append_available(
        validated.select(*ENRICHED_COLUMNS, "status_validacao"),
        Workspace(spark, output),
        "tagged",
    )
    return result.drop("modalidade", "trimestre", "ano", "descricao", "conta")


def stream_period_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the line count, total and exact operator count per state and period as expense lines arrive."""
    expenses = stream_table(spark, data_dir, "despesas")
    operators = read_table(spark, data_dir, "operadoras")
    totals = updates.compute_running_state_totals(expenses, operators)
    workspace = Workspace(spark, output)
    return upsert_available(totals, workspace, "state_totals", workspace.state_totals)


def stream_expense_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the total, mean and standard deviation per legal name and state as expense lines arrive."""
    expenses = stream_table(spark, data_dir, "despesas")
    operators = read_table(spark, data_dir, "operadoras")
    summary = updates.compute_running_summary(expenses, operators)
    workspace = Workspace(spark, output)
    return upsert_available(summary, workspace, "summary", workspace.live_summary)
