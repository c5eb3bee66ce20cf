"""Predict an operator's category from its spending. For example, a dental plan spends little on hospital stays.

The model is a linear discriminant with a diagonal covariance. Features and weights are stored as DataFrames, so it
scales to any number of accounts and categories: training is an aggregation, and prediction is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from quarterbook.functions.text import UNKNOWN, coalesce_unknown
from quarterbook.models.profiles import sum_spending_by_group
from quarterbook.operators.accounts import code_lengths, with_prefixes
from quarterbook.scaling.joins import lookup_join
from quarterbook.schemas import TEXT_WIDTHS
from quarterbook.storage import materialize

# Operators whose key is a multiple of this are held out to evaluate the model on unseen data.
_TEST_EVERY = 5


def predict_categories(
    expenses: DataFrame, operators: DataFrame, smoothing: float = 1e-4
) -> DataFrame:
    """Return the stored category, `split` and `predicted` category for each operator with spending.

    The model is trained on the `TRAIN` split only. `smoothing` is added to every feature's variance, so that a feature
    that happens to be constant within each category does not dominate the others.
    """
    split = (
        when(coalesce_unknown(col("modalidade")) == UNKNOWN, "UNKNOWN")
        .when(col("registro_ans") % _TEST_EVERY == 0, "TEST")
        .otherwise("TRAIN")
    )
    spending = sum_spending_by_group(expenses, col("conta")).withColumnRenamed(
        "group", "conta"
    )
    totals = spending.groupBy("registro_ans").agg(
        F.sum("spent").cast("double").alias("total")
    )
    labelled = operators.select("registro_ans", "modalidade", split.alias("split"))
    samples = materialize(labelled.join(totals, "registro_ans"), "subjects")
    features = _build_features(spending, samples)
    weights, biases = _fit_discriminants(features, samples, smoothing)

    terms = lookup_join(
        features.select("registro_ans", "prefix", "value"),
        weights,
        ["prefix"],
        repeats=True,
    )
    scores = terms.groupBy("registro_ans", "category", "bias").agg(
        F.sum(col("value") * col("weight")).alias("sum")
    )
    scored_category = struct(
        F.round(col("bias") + col("sum"), 6).alias("score"), "category"
    )
    best_scores = scores.groupBy("registro_ans").agg(
        F.max(scored_category).alias("best")
    )
    # If a category shares no features with an operator, its score is just its bias.
    best_bias_only = (
        biases.withColumn("sum", lit(0)).agg(F.max(scored_category)).scalar()
    )
    predicted = greatest("best", best_bias_only)["category"].alias("predicted")
    return samples.join(best_scores, "registro_ans", "left").select(
        *labelled.columns, predicted
    )


def _build_features(spending: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute `value`, the square root of an operator's spending share, for each account and ancestor `prefix` it uses.

    The square root keeps the largest account from dominating small but informative ones.
    """
    lengths = array_union(
        sequence(lit(1), lit(TEXT_WIDTHS["conta"])), code_lengths(spending)
    )
    rollup = (
        with_prefixes(spending, lengths)
        .groupBy("registro_ans", "prefix")
        .agg(F.sum("spent").alias("spent"))
    )
    value = sqrt(col("spent").cast("double") / col("total")).alias("value")
    joined = lookup_join(rollup, samples, ["registro_ans"], costly=True)
    category = when(col("split") == "TRAIN", col("modalidade")).alias("category")
    return materialize(
        joined.select("registro_ans", category, "prefix", value), "features"
    )


def _fit_discriminants(
    features: DataFrame, samples: DataFrame, smoothing: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return the weights per category and `prefix` (with `bias` joined), and all category biases."""
    training = samples.filter(col("split") == "TRAIN")
    class_sizes = training.groupBy(col("modalidade").alias("category")).agg(
        count("*").alias("size")
    )
    sums = features.groupBy("category", "prefix").agg(
        count("*").alias("users"),
        F.sum("value").alias("sum"),
        F.sum(col("value") ** 2).alias("squares"),
    )
    means = lookup_join(sums, class_sizes, ["category"], "left").withColumn(
        "mean", col("sum") / col("size")
    )
    means = materialize(means, "means")

    within_class_scatter = F.sum(col("squares") - col("sum") * col("mean"))
    variance = (within_class_scatter / max(training.count(), 1) + smoothing).alias(
        "variance"
    )
    # Drop features used by only one operator, since they do not generalize.
    variances = (
        means.groupBy("prefix")
        .agg(variance, F.sum("users").alias("users"))
        .filter(col("users") > 1)
    )
    weights = lookup_join(
        means.dropna(subset="category"), variances.drop("users"), ["prefix"]
    )
    weights = materialize(
        weights.withColumn("weight", col("mean") / col("variance")), "weights"
    )

    norms = weights.groupBy("category").agg(
        F.sum(col("weight") * col("mean")).alias("norm")
    )
    bias = (log("size") - coalesce("norm", lit(0)) / 2).alias("bias")
    biases = materialize(
        class_sizes.join(norms, "category", "left").select("category", bias), "biases"
    )
    return (
        lookup_join(
            weights.select("category", "prefix", "weight"), biases, ["category"]
        ),
        biases,
    )
