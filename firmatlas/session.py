"""SparkSession factory and the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults applied when a streaming query starts, unless the session already sets them.
STREAM_SETTINGS = {
    # Late rows are never dropped, so streams retain state for every key. Store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a Python source restarted with the availableNow trigger stops after replaying its last batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on AQE to split a hot key's partition across many tasks. Above 2,000 shuffle partitions,
    # AQE only detects the skew if the sizes of oversized blocks are reported accurately.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The steps of a job generate largely the same code; these settings let them reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("firmatlas").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
