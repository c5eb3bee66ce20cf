"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from quarterbook.scaling.sizes import estimate_size_bytes

_SMALL_BYTES_PER_CORE = 4 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, as it may be one row group. The scan already splits large inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")


def unpack_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, which replace any fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definitions, which executors may not have installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]
