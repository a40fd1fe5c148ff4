"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet, so they survive executor loss and Spark can plan
the next step using accurate size statistics.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomarts.sources.files import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geomarts-"))
    return sc.getCheckpointDir()


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = (
            Location(spark, scratch_root).new_temporary_folder("geomarts").path
        )
    return f"{_application_folders[key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the active ``scratch_scope``, or else to the application."""
    if (scope_dir := _scope_folder.get()) is None:
        return application_scratch_path(spark, prefix)
    return f"{scope_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    parent, _, name = application_scratch_path(spark, "scope").rpartition("/")
    with Location(spark, parent).temporary_folder(name) as scope_dir:
        token = _scope_folder.set(scope_dir.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextlib.contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter("false")
