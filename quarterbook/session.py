"""SparkSession setup for the CLI and tests. The jobs themselves run on any classic (non-Connect) session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes, and many would be recompiled with the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` master, or on `local_cores` threads (1 GiB each, 2 GiB minimum)."""
    builder = SparkSession.builder.appName("quarterbook").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": f"{max(local_cores, 2)}g",
                "spark.sql.shuffle.partitions": local_cores,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
                "spark.sql.files.openCostInBytes": "1m",
                "spark.ui.enabled": "false",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
