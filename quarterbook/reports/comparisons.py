"""Peer comparisons between operators, and per-operator outlier detection on expense lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, try_divide

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.numbers import rounded_ratio
from quarterbook.operators.moments import sum_moments, with_moments, with_statistics
from quarterbook.reports.totals import compute_period_totals
from quarterbook.scaling.joins import lookup_join


def compare_to_period_mean(expenses: DataFrame) -> DataFrame:
    """Return each operator's total per period, with the `period_mean` across operators and an `above_mean` flag.

    A window partitioned by period would process all of a period's operators in one task. The period aggregates, one row
    per date regardless of table size, are broadcast instead. Comparing `total * n` with the sum avoids rounding.
    """
    totals = compute_period_totals(expenses)
    period_stats = totals.groupBy(col("trimestre").alias("period")).agg(
        sum_amounts("total").alias("period_sum"), F.count("total").alias("reporting")
    )
    period_sum = col("period_sum")
    operator_count = col("reporting")
    return totals.join(
        broadcast(period_stats), col("trimestre").eqNullSafe(col("period"))
    ).select(
        *totals.columns,
        rounded_ratio(period_sum, operator_count).alias("period_mean"),
        coalesce(col("total") * operator_count > period_sum, lit(False)).alias(
            "above_mean"
        ),
    )


def with_periods_above_mean(comparisons: DataFrame) -> DataFrame:
    """Add each operator's count of above-mean periods to the output of `compare_to_period_mean`."""
    return comparisons.withColumn(
        "periods_above", count_if("above_mean").over(Window.partitionBy("registro_ans"))
    )


def count_operators_above_mean(comparisons: DataFrame, min_periods: int) -> DataFrame:
    """Count the operators above the mean in at least `min_periods` periods.

    Takes the output of `compare_to_period_mean` and returns a single row.
    """
    operators = comparisons.groupBy("registro_ans").agg(
        count_if("above_mean").alias("periods_above")
    )
    return operators.agg(
        count_if(col("periods_above") >= min_periods).alias(
            "qtd_operadoras_encontradas"
        )
    )


def find_outliers(expenses: DataFrame, max_z: float) -> DataFrame:
    """Return the lines whose amount is more than `max_z` standard deviations from their operator's mean."""
    lines = expenses.filter("registro_ans is not null and valor_despesas is not null")
    statistics = with_statistics(
        with_moments(lines).groupBy("registro_ans").agg(*sum_moments())
    )
    operator_stats = statistics.select(
        "registro_ans", "amount_count", "amount_sum", "deviation"
    )

    count = col("amount_count")
    diff_from_mean = (col("valor_despesas") * count - col("amount_sum")).cast(
        "double"
    ) / count
    z_score = try_divide(diff_from_mean, col("deviation")).alias("z_score")
    scored_lines = lookup_join(lines, operator_stats, ["registro_ans"]).select(
        "id", "registro_ans", "trimestre", "conta", "valor_despesas", z_score
    )
    return scored_lines.filter(F.abs("z_score") > max_z)
