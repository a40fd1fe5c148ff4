"""SparkSession factories for CLI jobs and local development."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _builder(app_name: str) -> SparkSession.Builder:
    # Recording the Python call site takes about a millisecond per column expression,
    # which adds up to seconds in the iterative jobs.
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def job_session(app_name: str) -> SparkSession:
    """Get or create a job session. Master and resource settings come from ``spark-submit``."""
    return _builder(app_name).getOrCreate()


def local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small datasets."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = _builder("geomarts").master(f"local[{cores}]")
    return builder.config(map=defaults | (settings or {})).getOrCreate()
