"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(app_name: str) -> SparkSession:
    """Build a UTC session with the web UI disabled. ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Capturing the Python call site costs about a dozen JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
