"""Downstream pipeline stages as standalone jobs that exchange data through CSV files.

Each `..._csv` option is the path to an upstream job's export, a directory of CSV files, or a single file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quarterbook import schemas
from quarterbook.functions.money import sum_amounts
from quarterbook.operators import constraints, serving
from quarterbook.operators.enrichment import cast_line_types
from quarterbook.operators.moments import with_moments
from quarterbook.operators.registry import require_non_empty
from quarterbook.operators.summary import GROUP
from quarterbook.operators.validation import count_invalid_lines
from quarterbook.plans import stages
from quarterbook.scaling.concurrency import side_by_side
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.sources.delivered_csv import read_csv_if_exists, read_csv
from quarterbook.sources.tables import read_table
from quarterbook.storage import materialize, create_local_dataframe
from quarterbook.workspace import Workspace


def _read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.ENRICHED_LINES, optional=["registry_row_no"])


def validate_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    consolidated_csv: str,
    output: str | None = None,
) -> DataFrame:
    """Validate lines from consolidated CSV files as `validate_expenses` does, and export them as CSV."""
    lines = read_csv(spark, consolidated_csv, schemas.CONSOLIDATED_LINES)
    return stages.export_validated(lines, Workspace(spark, output))


def enrich_from_csv(
    spark: SparkSession,
    data_dir: str,
    frequent: FrequentKeys | None = None,
    *,
    consolidated_csv: str,
    output: str | None = None,
) -> DataFrame:
    """Enrich lines from consolidated CSV files using the registry in `data_dir`, and export them as CSV.

    Python callers can pass the files' precomputed `frequent` operator keys to avoid recounting the lines.
    """
    lines = read_csv(spark, consolidated_csv, schemas.CONSOLIDATED_LINES)
    registry = require_non_empty(read_table(spark, data_dir, "registry_rows"))
    return stages.export_enriched(lines, registry, Workspace(spark, output), frequent)


def summarize_from_csv(
    spark: SparkSession, data_dir: str, *, enriched_csv: str, output: str | None = None
) -> DataFrame:
    """Summarize enriched CSV files and export the ranked result as gzipped CSV."""
    return stages.export_summary(
        with_moments(_read_enriched_csv(spark, enriched_csv)), Workspace(spark, output)
    )


def load_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    enriched_csv: str,
    summary_csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the three serving tables from enriched and summary CSV files, and return the expense table.

    Without summary files, the summary table is left empty. Without enriched files, the existing tables are unchanged.
    """
    workspace = Workspace(spark, output)
    enriched = materialize(_read_enriched_csv(spark, enriched_csv), "enriched")
    variant_counts = materialize(serving.count_operator_variants(enriched), "census")
    summary = (
        read_csv_if_exists(spark, summary_csv, schemas.SUMMARY) if summary_csv else None
    )
    stages.publish_tables(
        workspace,
        violations=lambda: constraints.find_width_violations(
            enriched, "enriched_lines"
        ),
        operators=serving.build_operator_rows(variant_counts),
        expenses_of=lambda operators: serving.build_expense_rows_from_enriched(
            enriched, variant_counts, operators
        ),
        summary=(
            create_local_dataframe(spark, [], schemas.SUMMARY)
            if summary is None
            else summary
        ),
    )
    return workspace.expenses.read()


def run_stages_from_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the consolidated lines as CSV, then validate, enrich, summarize and load, each from upstream CSV files.

    Returns control totals for the published expense table by operator and account, with the number of lines that
    failed validation and the summary total for the operator's name and state.
    """
    workspace = Workspace(spark, output)
    consolidated_path, validated_path, enriched_path, summary_path = (
        workspace.delivery(name).root
        for name in ("consolidated", "validated", "enriched", "summary")
    )
    workspace.delivery("consolidated").write_csv(
        read_table(spark, data_dir, "consolidated_lines")
    )
    # An operator never has more accounts than lines, so one key count covers both the enrichment and the final join.
    frequent_keys = FrequentKeys(
        cast_line_types(read_csv(spark, consolidated_path, schemas.CONSOLIDATED_LINES)),
        ["registro_ans"],
    )
    side_by_side(
        spark,
        lambda: validate_from_csv(
            spark, data_dir, consolidated_csv=consolidated_path, output=workspace.root
        ),
        lambda: enrich_from_csv(
            spark,
            data_dir,
            frequent_keys,
            consolidated_csv=consolidated_path,
            output=workspace.root,
        ),
    )
    summarize_from_csv(
        spark, data_dir, enriched_csv=enriched_path, output=workspace.root
    )
    expenses = load_from_csv(
        spark,
        data_dir,
        enriched_csv=enriched_path,
        summary_csv=summary_path,
        output=workspace.root,
    )

    validated = read_csv(
        spark,
        validated_path,
        "registro_ans string, conta string, status_validacao string",
    )
    account_totals = (
        expenses.unionByName(count_invalid_lines(validated), allowMissingColumns=True)
        .groupBy("registro_ans", "conta")
        .agg(
            count("id").alias("line_count"),
            sum_amounts("valor_despesas").alias("total"),
            coalesce(F.sum("invalid_lines"), lit(0)).alias("invalid_lines"),
        )
    )
    operators = lookup_join(
        workspace.operators.read(), workspace.summary.read(), GROUP, "left"
    )
    return lookup_join(
        account_totals.filter(col("line_count") > 0),
        operators,
        ["registro_ans"],
        frequent=frequent_keys,
    ).select(
        "registro_ans",
        "conta",
        "cnpj",
        *GROUP,
        "line_count",
        "total",
        "invalid_lines",
        "total_despesas",
    )
