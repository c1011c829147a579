"""Spark session setup for jobs run from the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Fixed at session startup. The caller's settings take precedence.
STATIC_SETTINGS = {
    # Capturing the Python call site of every expression costs more than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled jobs shouldn't open a web UI port by default.
    "spark.ui.enabled": "false",
}

# Applied only if the cluster leaves them unset. They affect performance, never results.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB so that streaming state can exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the given settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STATIC_SETTINGS, **(settings or {})}
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
