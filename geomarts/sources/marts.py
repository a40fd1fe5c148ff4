"""Read and write data marts: plain Parquet tables that are fully overwritten on each write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.files import Location
from geomarts.sources.scratch import empty_table, shuffle_cleanup


class IncompleteTableError(FileNotFoundError):
    """Raised when a table is missing or the job that wrote it did not finish."""


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return when the table's last write completed, in epoch milliseconds, or None if it didn't."""
    return (Location(spark, path) / "_SUCCESS").modified_at()


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by an upstream job, raising if it is missing or incomplete."""
    if get_completion_time(spark, path) is None:
        raise IncompleteTableError(
            f"no finished table at {path}; run the job that writes it"
        )
    return spark.read.parquet(path)


def _overwrite(df: DataFrame, path: str, *, finished: bool = True) -> None:
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", finished
    )
    with shuffle_cleanup(df.sparkSession):
        writer.parquet(path, mode="overwrite", compression="zstd")


def write_mart(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files.

    If a complete table exists, the new data is first written to a hidden staging folder beside
    it, so a failed write leaves the table readable. The table is unavailable only while the
    staged files are moved into place, which does not rewrite any rows.
    """
    spark = df.sparkSession
    if get_completion_time(spark, path) is None:
        _overwrite(df, path)
    else:
        table_dir = Location(spark, path)
        with table_dir.parent().temporary_folder("_next-edition") as staging_dir:
            _overwrite(df, staging_dir.path)
            _overwrite(empty_table(spark, df.schema), path, finished=False)
            for name in sorted(
                staging_dir.names(), key=lambda name: name == "_SUCCESS"
            ):
                (staging_dir / name).move_to(table_dir / name)
        spark.catalog.refreshByPath(path)
    return spark.read.schema(df.schema).parquet(path)
