"""Expense reports by state and operator category.

Expenses are aggregated per operator before the join to operators, so a plain row count gives the operator count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    struct,
)

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.numbers import percent_of, rounded_ratio
from quarterbook.functions.text import coalesce_unknown
from quarterbook.reports.totals import filter_complete_lines, compute_period_totals
from quarterbook.scaling.ranking import get_top_rows


def get_top_states(expenses: DataFrame, operators: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` states by total across all periods, with their operator count and mean per operator.

    Null totals rank first. A null state ranks last among ties.
    """
    operator_totals = expenses.groupBy("registro_ans").agg(
        sum_amounts("valor_despesas").alias("total")
    )
    state_totals = (
        operator_totals.join(operators, "registro_ans")
        .groupBy("uf")
        .agg(
            sum_amounts("total").alias("despesas_totais"),
            count("*").alias("qtd_operadoras"),
        )
        .withColumn(
            "media_por_operadora",
            rounded_ratio(col("despesas_totais"), col("qtd_operadoras")),
        )
    )
    return get_top_rows(
        state_totals, top_n, -col("despesas_totais"), col("uf").isNull(), "uf"
    )


def compute_state_category_totals(
    expenses: DataFrame, operators: DataFrame
) -> DataFrame:
    """Compute each period's total by state and category, by state, by category, and overall."""
    filled_operators = operators.withColumns(
        {name: coalesce_unknown(col(name)) for name in ("uf", "modalidade")}
    )
    grouping_sets = [
        ["trimestre", "uf", "modalidade"],
        ["trimestre", "uf"],
        ["trimestre", "modalidade"],
        ["trimestre"],
    ]
    breakdown_labels = lit(["STATE_CATEGORY", "STATE", "CATEGORY", "ALL"])
    return (
        compute_period_totals(expenses)
        .join(filled_operators, "registro_ans")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            get(breakdown_labels, grouping_id().cast("int")).alias("breakdown"),
            sum_amounts("total").alias("total"),
            count("*").alias("operator_count"),
        )
        .select("trimestre", "breakdown", "uf", "modalidade", "total", "operator_count")
        .withColumn(
            "mean_per_operator", rounded_ratio(col("total"), col("operator_count"))
        )
    )


def get_top_operators_per_state(
    expenses: DataFrame, operators: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` operators by total for each state and period, with their share of the state's total.

    Spark pushes the row number filter down as a per-group limit within each task, so even the largest state's window
    partition receives at most `top_n` rows from each task.
    """
    totals = compute_period_totals(filter_complete_lines(expenses)).join(
        operators, "registro_ans"
    )
    rank_window = Window.partitionBy("uf", "trimestre").orderBy(
        desc("total"), "registro_ans"
    )
    top_operators = totals.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)

    # A struct join key makes the join null-safe, so rows with a null state still match.
    state_period = struct("uf", "trimestre")
    state_totals = totals.groupBy("uf", "trimestre").agg(
        sum_amounts("total").alias("state_total")
    )
    keyed_state_totals = state_totals.select(
        state_period.alias("state_period"), "state_total"
    )
    return top_operators.join(
        keyed_state_totals, state_period == col("state_period")
    ).select(
        "uf",
        "trimestre",
        "position",
        "registro_ans",
        "razao_social",
        "total",
        percent_of(col("total"), col("state_total")).alias("share_pct"),
    )
