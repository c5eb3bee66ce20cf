"""Refresh pipeline stages. Each takes DataFrames as input and publishes its output to a workspace.

The standalone jobs and the full refresh share these functions. Stages are idempotent: each only adds a new version of
its outputs, so retrying after an interruption or rerunning produces the same tables.
"""

import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from quarterbook.functions.descriptions import KEYWORDS
from quarterbook.operators import (
    consolidation,
    constraints,
    enrichment,
    extraction,
    serving,
)
from quarterbook.operators.quarters import (
    build_latest_quarters_filter,
    with_archive_quarter,
)
from quarterbook.operators.registry import number_registry_rows, require_non_empty
from quarterbook.operators.summary import ranked_summary
from quarterbook.operators.validation import validate
from quarterbook.scaling.concurrency import side_by_side
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.sources import archives as archive_source
from quarterbook.sources import registry_files
from quarterbook.sources.staged_files import read_staged_folder
from quarterbook.storage import materialize, release_scratch_tables
from quarterbook.workspace import Workspace

log = logging.getLogger(__name__)


def land(
    archives: DataFrame, workspace: Workspace, as_of: datetime.date, num_quarters: int
) -> DataFrame:
    """Add the latest quarters' archives to the landing area and return the stored copies."""
    dated_archives = with_archive_quarter(archives)
    return workspace.landing.land(
        dated_archives,
        build_latest_quarters_filter(dated_archives, as_of, num_quarters),
    )


def stage_archives(
    archives: DataFrame, workspace: Workspace, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Replace the staged lines and the rejects. Archive contents are materialized so they are unpacked only once."""
    unpacked = materialize(archive_source.unpack(archives), "unpacked")
    ledger = archive_source.select_lines(unpacked)
    rejects = archive_source.select_rejects(unpacked)
    staged = _write_staged_lines(
        ledger, lambda account_stats: rejects, workspace, keywords
    )
    release_scratch_tables(unpacked)
    return staged


def stage_ledger(
    ledger: DataFrame, workspace: Workspace, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Replace the staged lines and the rejects using ledger lines that are already unpacked."""
    return _write_staged_lines(
        ledger, extraction.members_without_period, workspace, keywords
    )


def _write_staged_lines(
    ledger: DataFrame,
    get_rejects: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    keywords: Sequence[str],
) -> DataFrame:
    account_stats = extraction.compute_account_stats(ledger)
    lines_draft, rejects_draft = side_by_side(
        workspace.spark,
        lambda: workspace.staged.draft(
            extraction.extract_expense_lines(ledger, account_stats, keywords)
        ),
        lambda: workspace.ingest_rejects.draft(get_rejects(account_stats)),
    )
    workspace.staged.publish(lines_draft)
    workspace.ingest_rejects.publish(rejects_draft)
    release_scratch_tables(account_stats)
    return workspace.staged.read()


def scan_staging_folder(staging_dir: str, workspace: Workspace) -> DataFrame:
    """Return the lines from a directory of staged CSV files and publish unreadable input as rejects."""
    lines, rejects = read_staged_folder(workspace.spark, staging_dir)
    workspace.staging_rejects.replace(rejects)
    return lines


def consolidate(staged: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace the consolidated table and export it as CSV."""
    lines = consolidation.consolidate(staged).withColumn(
        "row_no", monotonically_increasing_id() + 1
    )
    consolidated = workspace.consolidated.replace(lines)
    workspace.delivery("consolidated").write_csv(consolidated.drop("row_no"))
    return consolidated


def scan_registry(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the registry records and publish the list of rejected files. Fails if no file yields any records."""
    unpacked = materialize(registry_files.unpack(files), "registry")
    workspace.registry_rejects.replace(registry_files.rejects_of(unpacked))
    return require_non_empty(registry_files.select_records(unpacked))


def load_registry(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace the registry table with the latest snapshot. An empty snapshot fails and leaves the table unchanged."""
    return workspace.registry.replace(
        number_registry_rows(
            scan_registry(registry_files.filter_latest_snapshot(files), workspace)
        )
    )


def export_enriched(
    consolidated: DataFrame,
    registry: DataFrame,
    workspace: Workspace,
    skewed_keys: FrequentKeys | None = None,
) -> DataFrame:
    enriched = enrichment.enrich(consolidated, registry, skewed_keys).select(
        *enrichment.ENRICHED_COLUMNS
    )
    workspace.delivery("enriched").write_csv(enriched)
    return enriched


def export_validated(consolidated: DataFrame, workspace: Workspace) -> DataFrame:
    validated = validate(consolidated)
    workspace.delivery("validated").write_csv(validated)
    return validated


def export_summary(totals: DataFrame, workspace: Workspace) -> DataFrame:
    """Export the summary of the enriched `totals` as gzipped CSV, sorted by total in descending order."""
    ranked = ranked_summary(totals)
    workspace.delivery("summary").write_csv(
        ranked.orderBy("position"), compression="gzip"
    )
    return ranked


def reload_tables(
    consolidated: DataFrame,
    registry: DataFrame,
    totals: DataFrame,
    skewed_keys: FrequentKeys,
    workspace: Workspace,
) -> None:
    """Replace the serving tables using the lines, their materialized enriched `totals` and the skewed operator keys."""
    publish_tables(
        workspace,
        violations=lambda: constraints.violations(registry, consolidated, skewed_keys),
        operators=serving.build_operator_rows(totals),
        expenses_of=lambda operators: serving.build_expense_rows(
            consolidated, registry, operators, skewed_keys
        ),
        summary=serving.build_summary_rows(totals),
    )


def publish_tables(
    workspace: Workspace,
    *,
    violations: Callable[[], DataFrame],
    operators: DataFrame,
    expenses_of: Callable[[DataFrame], DataFrame],
    summary: DataFrame,
) -> None:
    """Record constraint violations, then replace the operator, expense and summary tables.

    `expenses_of` builds the expense rows from the draft operator table. All three tables are written before any is
    published, so unreadable input leaves them all unchanged.
    """

    def write_star_schema_drafts() -> list[str]:
        draft = workspace.operators.draft(operators)
        return [
            draft,
            workspace.expenses.draft(
                expenses_of(workspace.operators.read_draft(draft))
            ),
        ]

    is_valid, star_schema_drafts, summary_draft = side_by_side(
        workspace.spark,
        lambda: workspace.violations.replace(violations()).isEmpty(),
        write_star_schema_drafts,
        lambda: workspace.summary.draft(summary),
    )
    if not is_valid:
        log.warning(
            "some rows break the serving tables' constraints; see %s",
            workspace.violations.root,
        )
    tables = (workspace.operators, workspace.expenses, workspace.summary)
    for table, draft in zip(tables, (*star_schema_drafts, summary_draft)):
        table.publish(draft)
