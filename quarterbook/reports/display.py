"""Metrics formatted for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from quarterbook.functions.money import format_brl, sum_amounts
from quarterbook.functions.numbers import rounded_ratio
from quarterbook.functions.text import short_label
from quarterbook.operators.summary import largest_first
from quarterbook.reports.totals import compute_period_totals
from quarterbook.scaling.ranking import get_top_rows
from quarterbook.schemas import AMOUNT_TYPE

TOP_OPERATORS_COLUMN = "top_5_operadoras"


def compute_dashboard_metrics(
    expense_moments: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row with the total and mean from `expense_moments`, and the top five `summary` rows by total."""
    entry = struct("position", struct("razao_social", "total_despesas").alias("entry"))
    top_operators = get_top_rows(summary, 5, *largest_first()).agg(
        sort_array(collect_list(entry))["entry"]
    )
    total = sum_amounts("amount_sum")
    metrics = expense_moments.agg(
        total.alias("total_despesas"),
        rounded_ratio(total, F.sum("amount_count"))
        .cast(AMOUNT_TYPE)
        .alias("media_despesas"),
    )
    return metrics.withColumn(TOP_OPERATORS_COLUMN, top_operators.scalar())


def format_operator_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Return each operator's total per period, with a BRL-formatted string and a short label for charts."""
    return (
        compute_period_totals(expenses)
        .join(operators, "registro_ans")
        .select(
            "registro_ans",
            "trimestre",
            short_label(col("razao_social")).alias("label"),
            "total",
            format_brl(col("total")).alias("total_text"),
        )
    )
