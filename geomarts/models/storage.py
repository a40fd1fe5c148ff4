"""Store model parameters as small Parquet tables for portability."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from geomarts.sources.marts import read_mart, write_mart


def write_parameters(spark: SparkSession, path: str, columns: dict) -> DataFrame:
    """Overwrite a small parameter table from a mapping of column names to value sequences."""
    return write_mart(spark.createDataFrame(pa.table(columns)), path)


def read_parameters(spark: SparkSession, path: str) -> list[Row]:
    """Collect a parameter table as sorted rows, one per feature or cluster."""
    return sorted(read_mart(spark, path).collect())
