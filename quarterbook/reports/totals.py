"""Aggregation of expense lines to one row per operator and period.

Every report aggregates here before joining or ranking. Partial aggregation makes the largest operator as cheap to
shuffle as the smallest, and the result has at most one row per operator and calendar date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.periods import quarter_index


def compute_period_totals(expenses: DataFrame) -> DataFrame:
    """Compute the `total` per operator and date. Nulls in either key form their own groups."""
    return expenses.groupBy("registro_ans", "trimestre").agg(
        sum_amounts("valor_despesas").alias("total")
    )


def filter_complete_lines(expenses: DataFrame) -> DataFrame:
    """Return the lines with a non-null operator, date and amount."""
    return expenses.filter(
        "registro_ans is not null and trimestre is not null and valor_despesas is not null"
    )


def compute_quarter_totals(expenses: DataFrame) -> DataFrame:
    """Compute the `total` of complete lines per operator and calendar `quarter`, expressed as a quarter index."""
    quarter = quarter_index(col("trimestre")).alias("quarter")
    return (
        filter_complete_lines(expenses)
        .groupBy("registro_ans", quarter)
        .agg(sum_amounts("valor_despesas").alias("total"))
    )
