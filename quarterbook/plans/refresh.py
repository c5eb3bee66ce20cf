"""End-to-end batch pipeline, from archives and registry files to the serving tables."""

import datetime
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quarterbook.errors import StageError
from quarterbook.functions.money import sum_amounts
from quarterbook.operators.consolidation import consolidate
from quarterbook.operators.enrichment import (
    compute_enriched_totals,
    get_frequent_operators,
)
from quarterbook.operators.extraction import (
    compute_account_stats,
    extract_expense_lines,
)
from quarterbook.operators.summary import GROUP, summarize
from quarterbook.plans import inputs, stages
from quarterbook.plans.ingest import DEFAULT_AS_OF
from quarterbook.scaling.joins import lookup_join
from quarterbook.schemas import OPERATOR_ATTRIBUTES
from quarterbook.sources.tables import read_table
from quarterbook.storage import materialize
from quarterbook.workspace import Workspace

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    archive_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rebuild the serving tables and the summary export from all archives and the latest registry snapshot.

    Runs extraction, consolidation, enrichment, the summary and the table reload in order, stopping at the first
    failure. Invalid archives are recorded and skipped. Returns a reconciliation report from the published tables: each
    operator's line count and total per period, joined with the summary metrics for its name and state.
    """
    workspace = Workspace(spark, output)
    archives = inputs.read_archives(spark, data_dir, archive_dir)
    _rebuild(archives, inputs.registry_files(spark, data_dir, registry_dir), workspace)

    period_totals = (
        workspace.expenses.read()
        .groupBy("registro_ans", "trimestre")
        .agg(
            count("*").alias("line_count"), sum_amounts("valor_despesas").alias("total")
        )
    )
    operators = lookup_join(
        workspace.operators.read(), workspace.summary.read(), GROUP, "left"
    )
    return period_totals.join(operators, "registro_ans").select(
        "registro_ans",
        *OPERATOR_ATTRIBUTES,
        "trimestre",
        "line_count",
        "total",
        "total_despesas",
        "media_trimestral",
    )


def refresh_latest_quarters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    quarters: int = 3,
    archive_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Ingest the latest published quarters and rebuild all `full_refresh` outputs from those quarters only.

    Older quarters stay in the landing area but are not read. Returns the ranked summary.
    """
    workspace = Workspace(spark, output)
    registry_files = inputs.registry_files(spark, data_dir, registry_dir)
    with _wrap_stage_errors("land"):
        landed_archives = stages.land(
            inputs.read_archives(spark, data_dir, archive_dir),
            workspace,
            as_of,
            quarters,
        )
    return _rebuild(landed_archives, registry_files, workspace)


def ledger_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary by name and state directly from raw ledger lines in one query, without publishing it."""
    ledger = read_table(spark, data_dir, "ledger_lines")
    lines = consolidate(extract_expense_lines(ledger, compute_account_stats(ledger)))
    unnumbered_lines = lines.withColumn("row_no", lit(None).cast("bigint"))
    return summarize(
        compute_enriched_totals(
            unnumbered_lines, read_table(spark, data_dir, "registry_rows")
        )
    )


def _rebuild(
    archives: DataFrame, registry_files: DataFrame, workspace: Workspace
) -> DataFrame:
    with _wrap_stage_errors("extract"):
        staged = stages.stage_archives(archives, workspace)
    with _wrap_stage_errors("consolidate"):
        consolidated = stages.consolidate(staged, workspace)
    with _wrap_stage_errors("enrich"):
        registry = stages.load_registry(registry_files, workspace)
        totals = materialize(compute_enriched_totals(consolidated, registry), "totals")
        skewed_keys = get_frequent_operators(totals)
        stages.export_enriched(consolidated, registry, workspace, skewed_keys)
    with _wrap_stage_errors("summarize"):
        ranked = stages.export_summary(totals, workspace)
    with _wrap_stage_errors("load"):
        stages.reload_tables(consolidated, registry, totals, skewed_keys, workspace)
    return ranked


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    log.info("stage %s", name)
    try:
        yield
    except Exception as cause:
        raise StageError(f"stage {name} failed: {cause}") from cause
