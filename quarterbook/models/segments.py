"""Cluster operators into peer segments by spending profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    substring,
    unwrap_udt,
)

from quarterbook.models.profiles import sum_spending_by_group, build_share_vectors
from quarterbook.scaling.joins import lookup_join
from quarterbook.storage import materialize

# Length of the account code prefix that identifies the account group.
_PREFIX_LENGTH = 3

# Once assignments converge, centroids move only by rounding error. This takes far fewer iterations than the limit.
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000

# Initialization steps for each attempt. More steps help find rare profiles among many identical ones.
_KMEANS_INIT_STEPS = (2, 5, 10)


def segment_operators(expenses: DataFrame, n_segments: int) -> DataFrame:
    """Return each operator's `main_group`, 1-based `segment`, and `distance` from the segment's centroid.

    Centroids and distances are computed from the final assignments over all groups, rather than taken from the model.
    """
    spending = sum_spending_by_group(expenses, substring("conta", 1, _PREFIX_LENGTH))
    assignments = _assign_clusters(
        materialize(build_share_vectors(spending), "profiles"), n_segments
    )
    shares = lookup_join(spending, assignments, ["registro_ans"]).withColumn(
        "share", col("spent").cast("double") / col("total")
    )
    # `sizes` and `squared_norms` have one row per segment, so they are safe to broadcast.
    sizes = assignments.groupBy("segment").agg(count("*").alias("size"))
    sums = (
        shares.groupBy("segment", "group")
        .agg(F.sum("share").alias("sum"))
        .join(broadcast(sizes), "segment")
    )
    centroids = materialize(
        sums.select("segment", "group", (col("sum") / col("size")).alias("mean")),
        "means",
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean") ** 2).alias("norm")
    )

    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), and only groups where the operator has spending contribute to the sum.
    share = col("share")
    operators = (
        lookup_join(shares, centroids, ["segment", "group"])
        .groupBy("registro_ans", "segment")
        .agg(
            F.min(struct(-col("spent"), "group"))["group"].alias("main_group"),
            F.sum(share * (share - 2 * col("mean"))).alias("own_part"),
        )
    )
    distance = sqrt(greatest(col("norm") + col("own_part"), lit(0.0)))
    return operators.join(broadcast(squared_norms), "segment").select(
        "registro_ans", "main_group", "segment", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means with `k` capped at the distinct profile count. Retry with more init steps if a cluster is empty."""
    k = profiles.select(unwrap_udt("features")).distinct().limit(k).count()
    clustered = profiles.withColumn("prediction", lit(0))
    if k > 1:
        for seed, init_steps in enumerate(_KMEANS_INIT_STEPS):
            model = KMeans(
                k=k,
                seed=seed,
                initSteps=init_steps,
                maxIter=_MAX_ITERATIONS,
                tol=_CONVERGENCE_TOLERANCE,
            ).fit(profiles)
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                break
        clustered = model.transform(profiles)
    segment = (col("prediction") + 1).alias("segment")
    return materialize(clustered.select("registro_ans", "total", segment), "segments")
