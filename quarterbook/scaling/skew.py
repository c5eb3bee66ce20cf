"""Hot key detection and salting to mitigate data skew in shuffles."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from quarterbook.scaling.sizes import get_shuffle_partitions

# A key is hot when its row count exceeds this fraction of the average rows per task.
_TASK_SHARE = 0.5


class FrequentKeys:
    """The hot (frequent) values of `keys` in `df`, including null, and the number of tasks to spread each across.

    If given, `weight` names a column holding the number of rows that each row represents. The number of hot keys is at
    most twice `num_partitions` (default: the session's shuffle partitions), so the list is safe to broadcast. It is
    collected lazily and cached, because every consumer must see exactly the same list.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        num_partitions: int | None = None,
    ):
        self._rows = df
        self._keys = list(keys)
        self._weight = weight
        self.partitions = num_partitions or get_shuffle_partitions(df.sparkSession)

    @cached_property
    def _fetched(self) -> tuple[int, DataFrame]:
        spark = self._rows.sparkSession
        counts = self._rows.groupBy(*self._keys).agg(
            F.sum(self._weight or lit(1)).alias("_rows")
        )
        row_fraction = col("_rows") / counts.agg(F.sum("_rows")).scalar()
        num_tasks = least(
            ceil(row_fraction * self.partitions / _TASK_SHARE), "_rows"
        ).cast("int")
        hot_keys = counts.select(
            struct(*self._keys).alias("_key"), num_tasks.alias("_tasks")
        ).filter(col("_tasks") > 1)
        arrow_table = hot_keys.toArrow()
        return arrow_table.num_rows, broadcast(
            spark.createDataFrame(arrow_table, hot_keys.schema)
        )

    def __len__(self) -> int:
        return self._fetched[0]

    def salted(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add `salt_col`, which distributes each hot key's rows across its tasks and is 0 for other keys.

        Unlike a random salt, it is stable across task retries. The input partition ID separates identical rows, and a
        row hash spreads a key concentrated in one partition. If there are non-key bigint columns, such as IDs, only
        those are hashed, so scans can still prune the other columns.
        """
        non_key_dtypes = {
            column: dtype
            for column, dtype in df.dtypes
            if column not in self._keys and "map<" not in dtype
        }
        hash_cols = [
            column for column, dtype in non_key_dtypes.items() if dtype == "bigint"
        ] or non_key_dtypes
        salt = pmod(
            F.hash(lit(salt_col), *hash_cols).cast("bigint") + spark_partition_id(),
            "_tasks",
        )
        return self._with_tasks(df).select(
            *df.columns, coalesce(salt, lit(0)).cast("int").alias(salt_col)
        )

    def repeated(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value that `salted` can assign to its key."""
        salts = sequence(lit(0), coalesce("_tasks", lit(1)) - 1)
        return self._with_tasks(df).select(*df.columns, explode(salts).alias(salt_col))

    def flagged(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`, which is true for rows with a hot key."""
        return self._with_tasks(df).select(
            *df.columns, col("_tasks").isNotNull().alias(flag_col)
        )

    def _with_tasks(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumn("_tasks", lit(None).cast("int"))
        return df.join(self._fetched[1], struct(*self._keys) == col("_key"), "left")


def repartition_with_salting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, salting hot keys to spread them across multiple partitions."""
    salted = FrequentKeys(df, keys).salted(df, "_salt")
    return salted.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_salt"
    ).drop("_salt")


def aggregate_per_group(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    hot_keys: FrequentKeys,
) -> DataFrame:
    """Apply a chain of aggregations that each group by a superset of `keys`, sharing one shuffle across the steps.

    Non-skewed groups are repartitioned by `keys` once, and every step reuses that partitioning. Groups in `hot_keys`
    skip the repartition and use each aggregation's own finer-grained shuffle.
    """
    flagged = hot_keys.flagged(df, "_frequent")
    skewed, non_skewed = (
        flagged.filter(col("_frequent") == flag).drop("_frequent")
        for flag in (True, False)
    )
    result = aggregate(non_skewed.repartition(hot_keys.partitions, *keys))
    return result.unionByName(aggregate(skewed)) if hot_keys else result
