"""Forecast each operator's total for the next quarter.

Totals are year-to-date balances, so they accumulate through the year and reset in January. The model works on log
totals in two stages, with parameters shared across all operators:

1. The *seasonal step* is the median change from each quarter of the year to the next. These steps project each of an
   operator's recent totals to the target quarter, and the median of the resulting estimates is the baseline.
2. A linear regression adjusts the baseline by weighting each estimate's deviation from it. This gives recent quarters
   more weight and captures an operator's own trend.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exp,
    get,
    lit,
    log,
    shiftright,
    sort_array,
    stddev_pop,
    transform,
    when,
)

from quarterbook.functions.periods import start_of_quarter_index
from quarterbook.reports.totals import compute_quarter_totals
from quarterbook.reports.trends import total_at_quarter_offset
from quarterbook.storage import materialize

_HISTORY_QUARTERS = 5

# Log change from each quarter to the next under uniform spending; used for seasons with no observed change.
_DEFAULT_SEASONAL_STEPS = (
    math.log(2),
    math.log(3 / 2),
    math.log(4 / 3),
    math.log(1 / 4),
)

DEFAULT_OUTLIER_THRESHOLD = 0.6

# Labels with a standard deviation below this are effectively constant, and Spark refuses to fit a regression on them.
_MIN_SPREAD = 1e-6


def forecast(
    expenses: DataFrame, *, backtest: bool, outlier: float = DEFAULT_OUTLIER_THRESHOLD
) -> DataFrame:
    """Forecast the target quarter from earlier quarters, for each operator that filed in the preceding quarter.

    The target is the quarter after the table's latest or, with `backtest`, the latest itself. A log total that is
    `outlier` or more from the baseline is treated as a data entry error or partial statement and excluded from the fit.
    """
    origins = materialize(_build_forecast_origins(expenses), "history")
    latest_quarter = origins.agg(F.max("quarter")).first()[0] or 0
    target_quarter = latest_quarter if backtest else latest_quarter + 1
    # The last origin's outcome is the target itself, so exclude it from training to avoid leakage.
    is_training = col("quarter") < target_quarter - 1

    steps = _estimate_seasonal_steps(origins.filter(is_training))
    estimates = _with_estimates(origins, steps, outlier)
    weights = _fit_ensemble_weights(estimates.filter(is_training), outlier)

    adjustment = sum(
        weight * col("leanings")[lag] for lag, weight in enumerate(weights)
    )
    # The log is undefined for an operator with no positive total, so fall back to applying the seasonal step directly.
    fallback = col("recent")[0].cast("double") * exp(_sum_seasonal_steps(steps, 0))
    return estimates.filter(col("quarter") == target_quarter - 1).select(
        "registro_ans",
        start_of_quarter_index(col("quarter") + 1).alias("quarter_start"),
        col("outcome").alias("actual_total"),
        col("recent")[3].alias("year_ago_total"),
        coalesce(exp(col("baseline") + adjustment), fallback).alias("predicted_total"),
    )


def _build_forecast_origins(expenses: DataFrame) -> DataFrame:
    """Build one forecast origin per operator and quarter, with `recent` totals (newest first) and the `outcome`."""
    recent = array(*(total_at_quarter_offset(-lag) for lag in range(_HISTORY_QUARTERS)))
    return compute_quarter_totals(expenses).select(
        "registro_ans",
        "quarter",
        recent.alias("recent"),
        total_at_quarter_offset(1).alias("outcome"),
    )


def _estimate_seasonal_steps(origins: DataFrame) -> list[float]:
    # The exact median keeps one counter per distinct value, so round to three decimals to bound the cardinality.
    log_diff = F.round(log("outcome") - log(col("recent")[0]), 3)
    medians = dict(
        origins.filter(log_diff.isNotNull())
        .groupBy(col("quarter") % 4)
        .agg(F.median(log_diff))
        .collect()
    )
    return [
        medians.get(season, default)
        for season, default in enumerate(_DEFAULT_SEASONAL_STEPS)
    ]


def _sum_seasonal_steps(steps: list[float], lag: int) -> Column:
    """Sum the seasonal steps from `lag` quarters before the origin to the quarter after it."""
    by_season = [
        sum(steps[(season - offset) % 4] for offset in range(lag + 1))
        for season in range(4)
    ]
    return get(lit(by_season), col("quarter") % 4)


def _with_estimates(
    origins: DataFrame, steps: list[float], outlier: float
) -> DataFrame:
    """Add `baseline` and `leanings` (each estimate's deviation from the baseline, or zero if missing or an outlier)."""
    estimates = array(
        *(
            log(col("recent")[lag]) + _sum_seasonal_steps(steps, lag)
            for lag in range(_HISTORY_QUARTERS)
        )
    )
    count = array_size("known")
    baseline = col("baseline")
    median = (
        get("known", shiftright(count - 1, 1)) + get("known", shiftright(count, 1))
    ) / 2

    def compute_deviation(estimate: Column) -> Column:
        return when(
            F.abs(estimate - baseline) < outlier, estimate - baseline
        ).otherwise(0.0)

    return (
        origins.withColumn("estimates", estimates)
        .withColumn("known", sort_array(array_compact("estimates")))
        .withColumn("baseline", median)
        .withColumn("leanings", transform("estimates", compute_deviation))
    )


def _fit_ensemble_weights(estimates: DataFrame, outlier: float) -> list[float]:
    labelled = estimates.select(
        (log("outcome") - col("baseline")).alias("label"), "leanings"
    )
    examples = materialize(labelled, "examples").filter(F.abs("label") < outlier)
    if (examples.agg(stddev_pop("label")).first()[0] or 0) < _MIN_SPREAD:
        return [0.0] * _HISTORY_QUARTERS
    estimator = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-3)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(col("leanings")))
    )
    # Floating-point sums vary slightly with row order, so round the weights to keep forecasts deterministic.
    return [round(float(weight), 4) for weight in model.coefficients]
