"""Build a Spark session tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The logs compress to a few bytes per row, so even a small file split justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # For the same reason, file sizes alone would make tables look small enough to broadcast when they are not.
    "spark.sql.sources.fileCompressionFactor": "8",
    # A job runs dozens of plans; caching their generated code avoids recompiling it for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SPARK_CONF``, overridden by ``settings``.

    The jobs produce the same results in any session; these settings only affect speed and memory usage.
    """
    builder = SparkSession.builder.appName("chalkline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
