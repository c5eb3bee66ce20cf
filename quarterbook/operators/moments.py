"""Moments of amounts (count, sum and sum of squares), used to derive the total, mean and standard deviation.

The moments are additive, so lines can be pre-aggregated to one row per operator before a join and regrouped later.
They are exact decimals, so the statistics do not depend on partitioning or row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from quarterbook.functions.money import sum_amounts
from quarterbook.functions.numbers import rounded_ratio
from quarterbook.schemas import TOTAL_TYPE

MOMENT_COLUMNS = ("line_count", "amount_count", "amount_sum", "square_sum")

_SQUARE_SUM_TYPE = "decimal(38,4)"


def with_moments(df: DataFrame, amount_col: str = "valor_despesas") -> DataFrame:
    """Initialize the moment columns from each row's amount."""
    amount = col(amount_col)
    return df.withColumns(
        {
            "line_count": lit(1).cast("bigint"),
            "amount_count": amount.isNotNull().cast("bigint"),
            "amount_sum": amount.cast(TOTAL_TYPE),
            "square_sum": (amount * amount).cast(_SQUARE_SUM_TYPE),
        }
    )


def sum_moments() -> list[Column]:
    """Return aggregate expressions that sum each moment column and keep its name."""
    return [
        (sum_amounts(name) if name == "amount_sum" else F.sum(name)).alias(name)
        for name in MOMENT_COLUMNS
    ]


def with_statistics(moments: DataFrame) -> DataFrame:
    """Add the `mean`, rounded to cents, and the unrounded sample standard `deviation` from the moment columns.

    The textbook formula is prone to catastrophic cancellation. To avoid it, the subtraction is done in decimals,
    centered on the rounded mean, and only the small rounding correction uses floating point.
    """
    count = col("amount_count")
    total = col("amount_sum")
    mean = col("mean")
    residual = (total - count * mean).cast(TOTAL_TYPE)
    centered_square_sum = col("square_sum") - mean * (total + residual)
    corrected_square_sum = (
        centered_square_sum.cast("double") - F.pow(residual.cast("double"), 2) / count
    )
    stddev = when(count > 1, sqrt(corrected_square_sum / (count - 1)))
    return moments.withColumn("mean", rounded_ratio(total, count)).withColumn(
        "deviation", stddev
    )
