"""Enrichment, validation and summary jobs on `consolidated_lines` and `registry_rows`."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.constraints import violations
from quarterbook.operators.enrichment import compute_enriched_totals
from quarterbook.plans import inputs, stages
from quarterbook.reports import load_audits
from quarterbook.sources.tables import read_table
from quarterbook.workspace import Workspace


def enrich_expenses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Enrich each line with its operator's tax id, name, category and state, and export the lines as CSV.

    Unmatched lines are kept and marked `NAO_ENCONTRADO`. A duplicate registry key duplicates the matching lines.
    Fails if the registry is empty.
    """
    return stages.export_enriched(
        *inputs.read_lines_and_nonempty_registry(spark, data_dir),
        Workspace(spark, output)
    )


def validate_expenses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Tag each consolidated line with any tax id, amount and name issues, and export all lines as CSV."""
    validated = stages.export_validated(
        read_table(spark, data_dir, "consolidated_lines"), Workspace(spark, output)
    )
    return validated.select(
        "row_no", "cnpj", "razao_social", "valor_despesas", "status_validacao"
    )


def export_expense_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export ranked totals by legal name and state, with per-line mean and standard deviation, as gzipped CSV."""
    totals = compute_enriched_totals(
        *inputs.read_lines_and_nonempty_registry(spark, data_dir)
    )
    return stages.export_summary(totals, Workspace(spark, output))


def check_constraints(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish database constraint violations: invalid or duplicate keys, orphans, overlong text and invalid amounts."""
    consolidated, registry = inputs.read_lines_and_registry(spark, data_dir)
    return Workspace(spark, output).violations.replace(
        violations(registry, consolidated)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the validation issues that remain after enrichment, by state and period."""
    return load_audits.summarize_validation_results(
        *inputs.read_lines_and_registry(spark, data_dir)
    )


def registry_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List operators whose registry entry is missing, is duplicated or has no tax id, with the amounts affected."""
    return load_audits.find_registry_match_issues(
        *inputs.read_lines_and_registry(spark, data_dir)
    )


def summary_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the grand totals of the summary and the expense table, breaking down the difference by period."""
    return load_audits.reconcile_summary_with_expenses(
        *inputs.read_lines_and_registry(spark, data_dir)
    )
