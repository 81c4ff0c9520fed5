"""Build a Spark session with the library's recommended configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints are frequent, so compress them and clean them up once they are no longer referenced.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches repeat the same plans; these settings reuse generated code and speed up plan building.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "segue", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and shuffle partitions via ``options`` or spark-submit.

    The recommended settings do not affect job results, so any session can be used instead.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SPARK_CONF, **(options or {})})
        .getOrCreate()
    )
