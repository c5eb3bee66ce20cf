"""Machine learning jobs on the expense table."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models.categories import predict_categories
from quarterbook.models.forecast import DEFAULT_OUTLIER_THRESHOLD, forecast
from quarterbook.models.segments import segment_operators
from quarterbook.plans.inputs import read_expenses_and_operators
from quarterbook.sources.tables import read_table


def forecast_operator_expenses(
    spark: SparkSession, data_dir: str, *, outlier: float = DEFAULT_OUTLIER_THRESHOLD
) -> DataFrame:
    """Backtest each operator's latest-quarter forecast against the actual total, training only on earlier quarters.

    Totals that deviate from their baseline by a factor of `e ** outlier` or more are excluded from training.
    """
    return forecast(
        read_table(spark, data_dir, "despesas"), backtest=True, outlier=outlier
    )


def forecast_next_quarter(
    spark: SparkSession, data_dir: str, *, outlier: float = DEFAULT_OUTLIER_THRESHOLD
) -> DataFrame:
    """Forecast the next unfiled quarter, using the model that `forecast_operator_expenses` backtests."""
    return forecast(
        read_table(spark, data_dir, "despesas"), backtest=False, outlier=outlier
    ).drop("actual_total")


def infer_operator_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each operator's category from its expense lines, to impute unknown categories.

    20% of the labeled operators are held out as the `TEST` split for evaluating accuracy.
    """
    return predict_categories(*read_expenses_and_operators(spark, data_dir))


def operator_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 6
) -> DataFrame:
    """Cluster operators by their spending across accounts, for peer group comparisons."""
    return segment_operators(read_table(spark, data_dir, "despesas"), segments)
