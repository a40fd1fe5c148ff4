"""Read per-file schemas from Parquet footers, since Spark exposes only the merged schema."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

# Spark includes the write job's UUID in the name of every output file.
_WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


def file_per_schema(df: DataFrame) -> list[str]:
    """Return one file path per distinct schema among the Parquet input files of ``df``.

    Files from the same write job share a schema, so only one footer is read per job.
    """
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter
    file_by_write_id = {
        match[1] if (match := _WRITE_ID_PATTERN.search(uri)) else uri: unquote(uri)
        for uri in sorted(df.inputFiles())
    }
    file_by_schema: dict[str, str] = {}
    for file in file_by_write_id.values():
        schema = (
            read_footer(hadoop_conf, path_class(file))
            .getFileMetaData()
            .getSchema()
            .toString()
        )
        file_by_schema.setdefault(schema, file)
    return list(file_by_schema.values())
