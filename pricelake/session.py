"""SparkSession defaults tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Price tables use about ten bytes per row on disk, so even small splits hold many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many steps would otherwise evict and recompile their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and sizing come from ``overrides`` or ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("pricelake").config(map=conf).getOrCreate()
