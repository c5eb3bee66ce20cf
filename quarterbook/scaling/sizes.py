"""DataFrame size estimation, broadcast checks and partition sizing."""

from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json

from quarterbook.storage import is_local_mode

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SLOT_BYTES = 8

# Small enough for a task to sort in memory, assuming narrow rows.
_ROWS_PER_TASK = 250_000

# A DataFrame's input file listing is fixed, so a measurement stays valid for its lifetime.
_measured_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use the core count instead of the default 200."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to average at most `_ROWS_PER_TASK` rows each."""
    return max(get_shuffle_partitions(spark), ceil(row_count / _ROWS_PER_TASK))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    exponent = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if exponent else size) * 1024**exponent


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, as in `explain("cost")`. Runs no job, but greatly overestimates after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the approximate size of `df` in a hash table: one fixed slot per value plus variable-length data."""
    sizes = [lit(_SLOT_BYTES * (len(df.columns) + 1)).cast("bigint")]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            sizes.append(
                coalesce(octet_length(to_json(name) if "<" in dtype else name), lit(0))
            )
    return df.agg(F.sum(sum(sizes))).collect()[0][0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast threshold. It is measured because estimates use compressed sizes."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold > 0 and df not in _measured_bytes_cache:
        _measured_bytes_cache[df] = measure_size_bytes(df)
    return threshold > 0 and _measured_bytes_cache[df] <= threshold
