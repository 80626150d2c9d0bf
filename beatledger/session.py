"""SparkSession setup with defaults tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sections share most of their generated code, but the default codegen cache is too small.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows plan building tenfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and the shared folder come from ``spark-submit``."""
    builder = SparkSession.builder.appName("beatledger")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
