"""Read and write the city directory CSV, and parse the raw files used to update it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, trim

from geomarts.functions.parsing import parse_decimal, split_semicolon_fields
from geomarts.schemas import CITY_FIELDS, require_fields

RAW_HEADER = "city;lat;lng"

_CSV_OPTIONS = {"header": True, "escape": '"'}
# Spark's default nullValue would read both quoted and unquoted empty names as null.
_NULL_SENTINEL = "\0"


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read the city directory CSV. Columns are matched by name; invalid numbers become null."""
    raw = spark.read.csv(path, multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS)
    require_fields(raw.schema, CITY_FIELDS, path)
    typed_columns = [
        col(name).try_cast(dtype).alias(name) for name, dtype in CITY_FIELDS.items()
    ]
    return raw.select(*typed_columns)


def write_cities(cities: DataFrame, path: str) -> None:
    """Overwrite the city directory, preserving whitespace, commas and quotes in names."""
    cities.select(*CITY_FIELDS).write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def ingest_raw_cities(spark: SparkSession, path: str) -> DataFrame:
    """Parse a raw city file with lines such as ``Port Velu;-33,8712;151,2093``.

    Headers and blank lines are skipped anywhere in the file. Each remaining line yields a row of
    ``city``, ``city_lat`` and ``city_lon``, with null for missing or malformed fields.
    """
    line, fields = col("value"), col("fields")
    return (
        spark.read.text(path)
        .filter((trim(line) != "") & (line != RAW_HEADER))
        .select(split_semicolon_fields(line).alias("fields"))
        .select(
            nullif(get(fields, 0), lit("")).alias("city"),
            parse_decimal(get(fields, 1)).alias("city_lat"),
            parse_decimal(get(fields, 2)).alias("city_lon"),
        )
    )
