"""SparkSession configuration for the CLI. Resource sizing is left to ``spark-submit``."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed join partitions is worthwhile even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state has one row per user, which is too large to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "waymarts") -> SparkSession.Builder:
    """Return a session builder with the settings that the jobs are tuned for."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
