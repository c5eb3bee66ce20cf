"""Run streaming queries over all available data, with checkpoints so that each run resumes from the previous one."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quarterbook.scaling.sizes import SHUFFLE_PARTITIONS, get_shuffle_partitions
from quarterbook.sinks.tables import KeyedTable
from quarterbook.workspace import Workspace

# State is never evicted, so keep it on disk in RocksDB and upload a changelog per commit instead of a full snapshot.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def append_available(
    stream_df: DataFrame, workspace: Workspace, name: str, *partition_by: str
) -> DataFrame:
    """Append the stream's new rows to the append-only table `name`, and return the full table.

    The file sink records each committed micro-batch in a manifest, so files from an interrupted one are never read.
    """
    path = workspace.growing_table(name)
    _run_query(
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        workspace,
        name,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(path)


def upsert_available(
    updates_df: DataFrame, workspace: Workspace, name: str, table: KeyedTable
) -> DataFrame:
    """Upsert the rows of a streaming aggregate that each micro-batch updates, and return the full table.

    Replays are idempotent: a micro-batch retried after an interruption starts from the same state and writes the same
    rows. The table is compacted at the end, for consumers that read its folder directly.
    """
    _run_query(
        updates_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        ),
        workspace,
        name,
    )
    return (
        table.fold()
        if table.exists()
        else workspace.spark.createDataFrame([], table.schema)
    )


def _run_query(writer: DataStreamWriter, workspace: Workspace, name: str) -> None:
    settings = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(workspace.spark)),
    }
    with _QUERY_START_LOCK, _temporary_default_settings(workspace.spark, settings):
        query = (
            writer.option("checkpointLocation", workspace.progress(name))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that the session has not set, so that a query can copy them at startup."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
