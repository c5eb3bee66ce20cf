"""Jobs for loading the operator registry and resolving operator identities."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import identity, registry
from quarterbook.operators.registry_history import (
    aggregate_expenses_by_version,
    build_version_history,
)
from quarterbook.plans import inputs, stages
from quarterbook.sources.registry_files import select_records, unpack
from quarterbook.sources.tables import read_table
from quarterbook.workspace import Workspace


def registry_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    registry_dir: str | None = None
) -> DataFrame:
    """Read all registry snapshots into one table of string columns, handling encoding and header variations.

    Files with missing columns are published as rejects. Fails if no file yields any rows.
    """
    return stages.scan_registry(
        inputs.registry_files(spark, data_dir, registry_dir), Workspace(spark, output)
    )


def load_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    registry_dir: str | None = None
) -> DataFrame:
    """Publish the latest registry snapshot as the `registry_rows` table used by enrichment.

    Files with missing columns are published as rejects. Fails, keeping the existing table, if no file yields any rows.
    """
    return stages.load_registry(
        inputs.registry_files(spark, data_dir, registry_dir), Workspace(spark, output)
    )


def registry_snapshot_changes(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """List the operators added, removed or changed between consecutive registry snapshots."""
    files = inputs.registry_files(spark, data_dir, registry_dir)
    return registry.diff_snapshots(select_records(unpack(files)), files)


def point_in_time_expenses(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    registry_dir: str | None = None
) -> DataFrame:
    """Publish the registry's version history and aggregate staged lines by the version in effect when each arrived.

    Unlike enrichment, this also resolves operators that were later delisted. `basis` is `IN_FORCE`; `EARLY` or `DELISTED`
    for lines that arrived before or after the nearest version; or `UNLISTED`. Fails if the registry is empty.
    """
    files = inputs.registry_files(spark, data_dir, registry_dir)
    workspace = Workspace(spark, output)
    staged = read_table(spark, data_dir, "staged_lines")
    history = workspace.registry_history.replace(
        build_version_history(stages.scan_registry(files, workspace), files)
    )
    return aggregate_expenses_by_version(staged, history)


def deduplicate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one registry row per operator, preferring a valid tax id, to prevent fan-out in the enrichment join."""
    return registry.best_row_per_key(read_table(spark, data_dir, "registry_rows"))


def tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of every tax id in the registry and show how each would be stored."""
    return registry.get_tax_id_formats(read_table(spark, data_dir, "registry_rows"))


def tax_id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax ids that map to multiple legal names across the consolidated lines and the registry."""
    return identity.find_name_conflicts(
        *inputs.read_lines_and_registry(spark, data_dir)
    )


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registration numbers by company, as connected components linked by shared tax ids."""
    return identity.resolve_identity_groups(
        read_table(spark, data_dir, "registry_rows")
    )


def similar_operator_names(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Find pairs of operators in the same state whose names are identical or within `max_edits` edits.

    The summary groups by name, so it merges exact matches and may incorrectly split near matches.
    """
    return identity.find_similar_names(
        read_table(spark, data_dir, "operadoras"), max_edits
    )
