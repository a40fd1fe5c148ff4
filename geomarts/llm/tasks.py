"""Helpers for Python code running in Spark tasks: code shipping, Arrow batching and file I/O."""

from __future__ import annotations

import contextlib
import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from geomarts.sources.files import Location
from geomarts.sources.scratch import application_scratch_path

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 10_000
_shipped_app_ids: set[str] = set()


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that don't have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("geomarts"), "geomarts"):
            archive.writestr(name, source)
    bundle = Location(spark, application_scratch_path(spark, "code") + ".zip")
    bundle.create(buffer.getvalue())
    sc.addPyFile(bundle.uri())
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: pa.Schema | StructType | str,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    _ship_library(df.sparkSession)
    spark_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    return df.mapInArrow(func, spark_schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def coalesce_batches(chunks: Iterable[Sequence], schema: pa.Schema) -> Batches:
    """Combine small chunks, each a sequence of columns, into larger record batches."""
    pending, n_rows = [], 0
    for columns in chunks:
        pending.append(pa.record_batch(list(columns), schema=schema))
        n_rows += len(pending[-1]) + 1
        if n_rows >= _BATCH_ROWS:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_group(
    batches: Batches, pos_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches to group boundaries and yield each batch with its group offsets.

    The rows of a group must be contiguous and numbered from 0 in the column ``pos_col``.
    """

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.concat_batches(chunks)
        positions = batch[pos_col].to_numpy()
        if (
            positions[0]
            or ((positions[1:] != 0) & (positions[1:] != positions[:-1] + 1)).any()
        ):
            raise RuntimeError(f"rows did not arrive in the order of {pos_col}")
        return batch, np.append(np.flatnonzero(positions == 0), len(positions))

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        group_starts = np.flatnonzero(batch[pos_col].to_numpy() == 0)
        if len(group_starts) and (pending or group_starts[-1]):
            yield concat_with_offsets([*pending, batch[: group_starts[-1]]])
            pending, batch = [], batch[group_starts[-1] :]
        pending.append(batch)
    if pending:
        yield concat_with_offsets(pending)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterable[slice]:
    """Slice items into the fewest balanced chunks of about ``target_size``, never splitting one."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = max(int(ends[-1]), 1) if len(ends) else 1
    chunk_ids = np.minimum(ends - sizes, total - 1) * -(-total // target_size) // total
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, offsets, offsets[1:])


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a job's output folder and return its URI. The folder must be new or empty."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder.uri()


def to_arrow_uri(uri: str) -> str:
    """Convert ``s3a://`` and ``s3n://`` URIs to ``s3://``, the only S3 scheme Arrow supports."""
    return re.sub("^s3[an]://", "s3://", uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
    return filesystem.open_input_file(path)


@contextlib.contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so a failed task leaves only a hidden temporary file."""
    filesystem, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
