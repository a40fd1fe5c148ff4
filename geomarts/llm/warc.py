"""Read and write web pages as dictionary-compressed WARC files with deduplicated payloads."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from geomarts.llm import tasks, warc_format
from geomarts.llm.documents import (
    join_by_size,
    document_key,
    filter_kept_documents,
    text_or_empty,
)
from geomarts.sources.scratch import materialize

FILE_BYTES = 512 * 2**20
SAMPLE_BYTES = 2 * 2**20
# Train the dictionary on only the start of long records, which holds the headers and boilerplate.
SAMPLE_RECORD_BYTES = 32 * 2**10
_READ_BATCH_BYTES = 8 * 2**20
_INDEX_BATCH_ROWS = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(doc: dict, date: str) -> str:
    name = f"{date}/{doc['id']}/{doc['content']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _iter_records(
    batches: tasks.Batches, date: str
) -> Iterator[tuple[int | None, bytes]]:
    for page in tasks.iter_rows(batches):
        headers = {
            "WARC-Type": "revisit" if page["original"] else "response",
            "WARC-Record-ID": _record_id(page["doc"], date),
            "WARC-Date": date,
            "WARC-Target-URI": warc_format.target_uri(page["url"]),
            "WARC-Page-ID": page["doc"]["id"],
        }
        if original := page["original"]:
            headers |= {
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original["doc"], date),
                "WARC-Refers-To-Target-URI": warc_format.target_uri(original["url"]),
                "WARC-Refers-To-Date": date,
            }
        yield page["doc"]["id"], warc_format.format_record(headers, page["payload"])


def _take_bytes(records: Iterator[tuple], n_bytes: int) -> Iterator[tuple]:
    """Yield records until their total size reaches ``n_bytes``, sizing each by its last element."""
    for record in records:
        yield record
        n_bytes -= len(record[-1]) + 1
        if n_bytes <= 0:
            return


def _write_files(
    batches: tasks.Batches, folder: str, date: str, level: int, file_bytes: int
) -> Iterator[tuple]:
    """Write a partition as WARC files and yield an index entry per record.

    File names and contents depend only on the partition and its rows, so retries are idempotent.
    """
    records = _iter_records(batches, date)
    for file_number in itertools.count():
        file_records = _take_bytes(records, file_bytes)
        if not (sample := list(_take_bytes(file_records, SAMPLE_BYTES))):
            return
        file_name = (
            f"pages-{TaskContext.get().partitionId():06}-{file_number:04}.warc.zst"
        )
        with tasks.new_file(f"{folder}/{file_name}") as file:
            prefixes = [record[:SAMPLE_RECORD_BYTES] for _, record in sample]
            compressor = warc_format.init_compressor(file, prefixes, level)
            for page_id, record in itertools.chain(sample, file_records):
                yield page_id, file_name, file.tell(), file.write(
                    compressor.compress(record)
                )


def _write_partition(batches: tasks.Batches, **settings) -> tasks.Batches:
    index_entries = _write_files(batches, **settings)
    while rows := list(itertools.islice(index_entries, _INDEX_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), schema=_INDEX_SCHEMA)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate pages and set ``original`` on those whose payload is stored by another page."""
    docs = pages.select(
        col("page_id").alias("doc_id"), "url", col("html").alias("text")
    )
    meets_min_size = octet_length(text_or_empty()) >= min_revisit_bytes
    digest = when(meets_min_size, unhex(sha2(text_or_empty(), 256))).alias("digest")
    digests = docs.groupBy(document_key("url"), "url", digest).agg(
        count("*").alias("repeats")
    )
    digests = materialize(digests, "payload-digests")

    latest = F.max(struct("doc.id", "doc", "url")).alias("original")
    groups = (
        digests.dropna(subset="digest")
        .groupBy("digest")
        .agg(latest, count("*").alias("n"))
    )
    originals = materialize(groups.filter("n > 1").drop("n"), "originals")
    duplicates = join_by_size(digests, originals, "digest", hot_keys=True)
    revisits = duplicates.filter(col("doc") != col("original.doc")).select(
        "doc", "original"
    )

    deduped = filter_kept_documents(docs, digests.withColumn("kept", lit(True)), "url")
    payloads = deduped.select(
        document_key("url"), "url", text_or_empty().cast("binary").alias("payload")
    )
    return join_by_size(payloads, materialize(revisits, "revisits"), "doc", "left")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` as ``*.warc.zst`` files in a new folder.

    Each file holds about ``file_bytes`` of uncompressed records and uses a dictionary trained on
    its first records. Among pages with identical payloads of at least ``min_revisit_bytes``, the
    one with the largest id is written as a response and the rest as revisits. A naive
    ``captured_at`` is treated as UTC. Returns the index (``page_id``, ``file``, ``offset``,
    ``length``), which is written last, as the Parquet table ``index`` in the folder.

    Null html becomes an empty payload, and long payloads are not truncated. A null or empty url
    becomes ``about:blank``. A null id is omitted from the record and sorts first. Identical rows
    are deduplicated. Other columns are ignored, and empty input produces no WARC files.
    """
    if captured_at.tzinfo:
        captured_at = captured_at.astimezone(dt.timezone.utc)
    writer = functools.partial(
        _write_partition,
        folder=tasks.create_output_folder(pages.sparkSession, folder),
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        level=level,
        file_bytes=file_bytes,
    )
    ordered = _with_originals(pages, min_revisit_bytes).sortWithinPartitions("doc")
    tasks.map_batches(ordered, writer, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    payload = (
        block.partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else None
    )
    if payload is not None and digest not in (None, warc_format.sha1_base32(payload)):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} doesn't match its digest"
        )
    return {
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "original_id": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _read_files(batches: tasks.Batches) -> tasks.Batches:
    for entry in tasks.iter_rows(batches):
        with tasks.open_file(entry["file_path"]) as file:
            records = warc_format.read_file(file)
            while rows := [
                _record_to_row(*record)
                for record in _take_bytes(records, _READ_BATCH_BYTES)
            ]:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's WARC files into one row per record, verifying payload digests.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``original_id`` (the record that
    a revisit refers to), ``payload_digest`` (base32 SHA-1) and, for responses, ``payload``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    paths = files.select("_metadata.file_path")
    return tasks.map_batches(paths, _read_files, _RECORDS_SCHEMA)


def read_record(file_uri: str, offset: int) -> dict:
    """Read the record at an offset from the index, with the same fields as ``read_warc``."""
    with tasks.open_file(file_uri) as file:
        return _record_to_row(*next(warc_format.read_file(file, offset)))


def resolve_revisits(records: DataFrame, payload_expr: Column) -> DataFrame:
    """Replace ``payload`` with the aliased ``payload_expr``, filling revisits from their original.

    Pass ``F.col("payload")`` to restore the raw payloads. Also adds ``refers_to``, the original's
    ``page_id``. Both are null for a revisit whose original is missing from ``records``.
    """
    other_cols = records.drop("payload").columns
    materialized = materialize(records.select(*other_cols, payload_expr), "records")
    value_col = materialized.columns[-1]
    is_revisit = col("record_type") == "revisit"
    originals = materialized.filter(~is_revisit).select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        value_col,
    )
    revisits = materialized.filter(is_revisit).drop(value_col)
    resolved = join_by_size(revisits, originals, "original_id", "left", hot_keys=True)
    return materialized.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
