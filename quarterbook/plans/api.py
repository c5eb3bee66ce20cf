"""Batch jobs that compute read API responses: searches, lookups, histories and the dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from quarterbook.operators import documents, lookups
from quarterbook.operators.enrichment import compute_enriched_totals
from quarterbook.operators.moments import sum_moments, with_moments
from quarterbook.operators.search import (
    DEFAULT_PAGE_SIZE,
    build_listing_pages,
    page_count,
    search_page,
)
from quarterbook.operators.search_batch import run_batch_search
from quarterbook.operators.serving import build_operator_rows
from quarterbook.operators.summary import named_operators, summarize
from quarterbook.plans import inputs
from quarterbook.reports.display import TOP_OPERATORS_COLUMN, compute_dashboard_metrics
from quarterbook.sources.tables import read_table_if_exists, read_table, register_views
from quarterbook.storage import materialize
from quarterbook.workspace import Workspace


def _read_api_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests").filter(
        col("endpoint") == endpoint
    )


def dashboard(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the dashboard as one JSON object: the total and mean of the loaded lines, and the top five legal names.

    Returns one row per name. The names come from the summary, which also includes operators that are not loaded
    because they lack a tax id, so their amounts may not reconcile with the total.
    """
    totals = materialize(
        compute_enriched_totals(*inputs.read_lines_and_registry(spark, data_dir)),
        "totals",
    )
    operator_totals = totals.groupBy("registro_ans").agg(*sum_moments())
    loaded_totals = operator_totals.join(
        build_operator_rows(totals), "registro_ans", "left_semi"
    )
    return _deliver_dashboard(
        compute_dashboard_metrics(loaded_totals, summarize(totals)),
        Workspace(spark, output),
    )


def serving_dashboard(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the dashboard from the serving tables, without rereading the consolidated lines.

    The top five names come from the stored summary, or from the expense lines if `data_dir` has no summary.
    """
    expenses, operators = inputs.read_expenses_and_operators(spark, data_dir)
    totals = materialize(
        with_moments(expenses).groupBy("registro_ans").agg(*sum_moments()), "totals"
    )
    summary = read_table_if_exists(spark, data_dir, "despesas_agregadas")
    if summary is None:
        summary = summarize(totals.join(named_operators(operators), "registro_ans"))
    return _deliver_dashboard(
        compute_dashboard_metrics(totals, summary), Workspace(spark, output)
    )


def _deliver_dashboard(metrics: DataFrame, workspace: Workspace) -> DataFrame:
    delivery = workspace.delivery("dashboard")
    delivery.write_json(metrics)
    exported = delivery.read_json(metrics.schema)
    return exported.select(
        "*", posexplode_outer(TOP_OPERATORS_COLUMN).alias("index", "leader")
    ).select(
        (col("index") + 1).alias("position"),
        "leader.razao_social",
        col("leader.total_despesas").alias("operator_total"),
        "total_despesas",
        "media_despesas",
    )


def operator_page(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    search: str | None = "saúde",
    page: int = 2,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Export one page of the operators whose name or tax id contains `search`, as one JSON object.

    Matching is case-insensitive and accent-sensitive; `%` and `_` are wildcards. Returns one row per operator on the
    page, with the hit count and page count. An empty page returns one row with only those two counts.
    """
    page_result = search_page(
        read_table(spark, data_dir, "operadoras"), search, page, size
    )
    delivery = Workspace(spark, output).delivery("operator_page")
    delivery.write_json(page_result)
    exported = delivery.read_json(page_result.schema)
    return exported.select(
        "total", posexplode_outer("data").alias("index", "operator")
    ).select(
        (col("index") + 1).alias("position"),
        "operator.*",
        "total",
        page_count(col("total"), size).alias("page_count"),
    )


def operator_listing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Export the unfiltered operator listing as ready-to-serve JSON Lines, one page per line."""
    pages = build_listing_pages(read_table(spark, data_dir, "operadoras"), size)
    Workspace(spark, output).delivery("operator_listing").write_lines(
        pages.select("document")
    )
    return pages


def publish_operator_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
    buckets: int = 8,
) -> DataFrame:
    """Export each tax id's operator details and paginated expense history as ready-to-serve JSON Lines.

    Each line contains `cnpj`, `page_no` and `document`, and is written to the partition `bucket=crc32(cnpj) % buckets`.
    Returns one row per document; page 0 is the detail document.
    """
    expenses, operators = inputs.read_expenses_and_operators(spark, data_dir)
    histories = materialize(
        documents.build_history_documents(operators, expenses, size), "histories"
    )
    details = documents.build_detail_documents(operators)
    workspace = Workspace(spark, output)
    workspace.delivery("operator_details").write_lines_by_key(
        documents.to_keyed_json_lines(details), "cnpj", buckets
    )
    workspace.delivery("operator_histories").write_lines_by_key(
        documents.to_keyed_json_lines(histories), "cnpj", buckets
    )
    return histories.unionByName(details, allowMissingColumns=True)


def search_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged search requests in one batch, returning the hit count and page keys for each."""
    return run_batch_search(
        _read_api_requests(spark, data_dir, "list"),
        read_table(spark, data_dir, "operadoras"),
    )


def operator_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged tax id lookups, returning every operator whose stored id matches exactly."""
    return lookups.lookup_operators(
        _read_api_requests(spark, data_dir, "detail"),
        read_table(spark, data_dir, "operadoras"),
    )


def operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense lines for every tax id with a logged history request, with periods ranked newest first."""
    expenses, operators = inputs.read_expenses_and_operators(spark, data_dir)
    return lookups.lookup_expense_histories(
        _read_api_requests(spark, data_dir, "history"), operators, expenses
    )


def missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tax ids whose lookups failed only because of a format mismatch, with their request counts.

    Stored ids have no leading zeros or punctuation, so even the official format can fail to match.
    """
    requests = read_table(spark, data_dir, "api_requests").filter(
        col("endpoint").isin("detail", "history")
    )
    return lookups.find_tax_id_format_mismatches(
        requests, read_table(spark, data_dir, "operadoras")
    )


def find_operator(spark: SparkSession, data_dir: str, *, cnpj: str) -> DataFrame:
    """Return the operators with the given tax id, or an empty DataFrame if none match."""
    return lookups.filter_by_tax_id(read_table(spark, data_dir, "operadoras"), cnpj)


def find_expenses(spark: SparkSession, data_dir: str, *, cnpj: str) -> DataFrame:
    """Return the expense lines for the given tax id, newest period first."""
    expenses, operators = inputs.read_expenses_and_operators(spark, data_dir)
    return lookups.get_expense_history(operators, expenses, cnpj)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the tables in `data_dir`, binding `:name` placeholders from `parameters`."""
    register_views(spark, data_dir)
    return spark.sql(query, args=dict(parameters or {}))
