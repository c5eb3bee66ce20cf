"""Analytics jobs on the serving tables `despesas` and `operadoras`.

A *period* is any distinct date in `trimestre`; a *quarter* is a calendar quarter, which may contain several periods.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.plans.inputs import read_expenses_and_operators
from quarterbook.reports import (
    comparisons,
    composition,
    display,
    regions,
    sketches,
    trends,
)
from quarterbook.sources.tables import read_table


def _read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "despesas")


def top_expense_growth(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Rank operators by percentage expense growth from the first period to the last."""
    return trends.get_fastest_growing_operators(
        *read_expenses_and_operators(spark, data_dir), count
    )


def operator_growth_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's quarter-over-quarter and year-over-year growth."""
    return trends.compute_quarterly_growth(_read_expenses(spark, data_dir))


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert year-to-date balances to quarterly spend, which is null if the previous quarter is missing."""
    return trends.compute_quarterly_flows(_read_expenses(spark, data_dir))


def quarterly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-period mean and standard deviation by legal name and state; the summary's are per line."""
    return trends.compute_period_statistics(
        *read_expenses_and_operators(spark, data_dir)
    )


def missing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each operator's quarterly filings, which exclude it from growth comparisons."""
    return trends.find_filing_gaps(*read_expenses_and_operators(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Rank states by total expenses, with the operator count and the mean per operator."""
    return regions.get_top_states(*read_expenses_and_operators(spark, data_dir), count)


def state_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's totals by state, by operator category, by both and overall."""
    return regions.compute_state_category_totals(
        *read_expenses_and_operators(spark, data_dir)
    )


def top_operators_per_state(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Rank the largest operators per state and period, with their share of the state's expenses."""
    return regions.get_top_operators_per_state(
        *read_expenses_and_operators(spark, data_dir), count
    )


def operator_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's total with the mean across all operators for each period."""
    return comparisons.with_periods_above_mean(
        comparisons.compare_to_period_mean(_read_expenses(spark, data_dir))
    )


def above_average_count(
    spark: SparkSession, data_dir: str, *, min_periods: int = 2
) -> DataFrame:
    """Count the operators that spent more than the mean of all operators in at least `min_periods` periods."""
    return comparisons.count_operators_above_mean(
        comparisons.compare_to_period_mean(_read_expenses(spark, data_dir)), min_periods
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, *, max_z: float = 3.0
) -> DataFrame:
    """Flag lines whose amount is an outlier for their operator, such as amounts entered in cents."""
    return comparisons.find_outliers(_read_expenses(spark, data_dir), max_z)


def expense_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each operator's expenses per period into events, claims, general expenses, provisions and other."""
    return composition.compute_class_totals(_read_expenses(spark, data_dir))


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf lines into per-period subtotals at every level of the account hierarchy."""
    return composition.compute_prefix_totals(_read_expenses(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts, since a few large operators skew the mean."""
    return sketches.amount_quantiles(*read_expenses_and_operators(spark, data_dir))


def formatted_expense_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's total per period in Brazilian number format, with its name truncated for chart labels."""
    return display.format_operator_totals(*read_expenses_and_operators(spark, data_dir))
