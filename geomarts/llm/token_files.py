"""Read and write token ids as binary shards, each compressed with its own Re-Pair grammar.

A shard holds whole documents in id order. ``HEADER`` is followed by these little-endian sections:

    doc ids        int64 per document, then a null mask of one byte per document (1 = null)
    bounds         int64 per document plus one: token offsets within the shard
    rules          two symbols per rule
    rule lengths   uint32 per rule: the number of tokens it expands to
    sequence       the compressed symbol sequence

Symbols are stored as their low 16 bits, followed by one bitmap per higher bit that is needed.

Shards are small so that grammars are cheap to build and load, and each file concatenates many.
The Parquet table ``index`` in the same folder records each shard's file offset and corpus offset.
It is written last and lists only the files of successful tasks, so readers never see partial
output from lost executors.
"""

from __future__ import annotations

import functools
import itertools
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from geomarts.llm import tasks
from geomarts.llm.documents import document_key, text_or_empty
from geomarts.llm.prefix_sums import with_prefix_sums
from geomarts.llm.re_pair import Grammar, build_grammar
from geomarts.llm.tokenizer import load_tokenizer, word_tokenizer
from geomarts.operators.skew import parallelism
from geomarts.sources.files import Location
from geomarts.sources.scratch import materialize

MAGIC = b"REPAIR01"
# Magic bytes, then the counts of documents, terminals, rules and sequence symbols.
HEADER = struct.Struct("<8s4Q")
SHARD_TEXT_BYTES = 8 * 2**20
FILE_BYTES = 512 * 2**20

_SHARD_INDEX_SCHEMA = "part long, number long, file string, offset long, first_id long, last_id long, n_tokens long"


def _high_bits(n_symbols: int) -> range:
    return range(16, (n_symbols - 1).bit_length())


@dataclass(frozen=True)
class TokenShard:
    """Consecutive documents compressed with a shared grammar."""

    doc_ids: pa.Array
    bounds: np.ndarray
    grammar: Grammar

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` without decoding the others."""
        return self.grammar.expand(int(self.bounds[index]), int(self.bounds[index + 1]))

    def to_bytes(self) -> bytes:
        """Serialize the shard to the binary file format."""
        grammar = self.grammar
        high_bits = _high_bits(grammar.n_terminals + len(grammar.rules))

        def pack_symbols(symbols: np.ndarray) -> list[np.ndarray]:
            bit_planes = [
                np.packbits((symbols >> bit & 1).astype(bool)) for bit in high_bits
            ]
            return [symbols.astype("<u2"), *bit_planes]

        counts = (
            len(self.doc_ids),
            grammar.n_terminals,
            len(grammar.rules),
            len(grammar.sequence),
        )
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.bounds.astype("<i8"),
            *pack_symbols(grammar.rules.ravel()),
            grammar.rule_lengths.astype("<u4"),
            *pack_symbols(grammar.sequence),
        ]
        return HEADER.pack(MAGIC, *counts) + b"".join(
            section.tobytes() for section in sections
        )

    @classmethod
    def read(cls, uri: str, offset: int = 0) -> TokenShard:
        """Load the shard that starts at ``offset`` in a file, leaving its token ids compressed."""
        with tasks.open_file(uri) as file:
            file.seek(offset)
            magic, n_docs, n_terminals, n_rules, n_symbols = HEADER.unpack(
                file.read(HEADER.size)
            )
            if magic != MAGIC:
                raise ValueError(f"{uri} at {offset} is not a token shard")

            def read_array(dtype: str, count: int) -> np.ndarray:
                return np.frombuffer(
                    file.read(count * np.dtype(dtype).itemsize), dtype, count
                )

            def read_symbols(count: int) -> np.ndarray:
                values = read_array("<u2", count).astype(np.uint32)
                for bit in _high_bits(n_terminals + n_rules):
                    bit_plane = np.unpackbits(
                        read_array("u1", -(-count // 8)), count=count
                    )
                    values |= bit_plane.astype(np.uint32) << bit
                return values

            doc_ids = pa.array(read_array("<i8", n_docs), mask=read_array("?", n_docs))
            bounds = read_array("<i8", n_docs + 1)
            rules = read_symbols(2 * n_rules).reshape(-1, 2)
            lengths = read_array("<u4", n_rules)
            return cls(
                doc_ids,
                bounds,
                Grammar(n_terminals, rules, lengths, read_symbols(n_symbols)),
            )


def _build_shards(
    batches: tasks.Batches, tokenizer: Broadcast[str], end_id: int, text_bytes: int
) -> Iterator[TokenShard]:
    for batch in batches:
        for chunk in tasks.chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), text_bytes
        ):
            ids, bounds = word_tokenizer(tokenizer.value).encode_texts(
                batch["text"][chunk]
            )
            grammar = build_grammar(
                np.insert(ids.astype(np.uint32), bounds[1:], end_id)
            )
            yield TokenShard(
                batch["id"][chunk], bounds + np.arange(len(bounds)), grammar
            )


def _write_shards(
    batches: tasks.Batches, folder: str, file_bytes: int, **settings
) -> tasks.Batches:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    shards = enumerate(_build_shards(batches, **settings))
    for first in shards:
        file_name = f"shard-{partition_id:06}-{first[0]:05}-{attempt_id}.repair"
        with tasks.new_file(f"{folder}/{file_name}") as file:
            for shard_number, shard in itertools.chain([first], shards):
                index_entry = {
                    "part": [partition_id],
                    "number": [shard_number],
                    "file": [file_name],
                    "offset": [file.tell()],
                    "first_id": shard.doc_ids[:1],
                    "last_id": shard.doc_ids[-1:],
                    "n_tokens": shard.bounds[-1:],
                }
                file.write(shard.to_bytes())
                yield pa.record_batch(index_entry)
                if file.tell() >= file_bytes:
                    break


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write to a new folder in document id order.

    A shard holds at most about ``shard_text_bytes`` of text, or one longer document, which bounds
    task memory. A new file is started once the current one reaches ``file_bytes``.

    Null or empty text produces only ``end_id``. Duplicate rows are kept, and null ids sort last.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    # Salt with the input partition id so that heavily duplicated rows can span several ranges.
    texts = docs.select(
        document_key(),
        text_or_empty().alias("text"),
        spark_partition_id().alias("origin"),
    )
    partitioned = texts.repartitionByRange(parallelism(spark), "doc", "origin")
    ordered = partitioned.sortWithinPartitions("doc").select("doc.id", "text")
    writer = functools.partial(
        _write_shards,
        tokenizer=load_tokenizer(spark, tokenizer_path),
        folder=tasks.create_output_folder(spark, folder),
        end_id=end_id,
        text_bytes=shard_text_bytes,
        file_bytes=file_bytes,
    )
    shards = materialize(
        tasks.map_batches(ordered, writer, _SHARD_INDEX_SCHEMA), "shard-files"
    )
    index = with_prefix_sums(shards, ["part", "number"], {"start": col("n_tokens")})
    index.drop("part", "number").hint("rebalance").write.parquet(f"{folder}/index")


def _read_shards(
    batches: tasks.Batches, folder: str, doc_id: int | None
) -> tasks.Batches:
    for index_entry in tasks.iter_rows(batches):
        shard = TokenShard.read(
            f"{folder}/{index_entry['file']}", index_entry["offset"]
        )
        start, end = 0, len(shard.doc_ids)
        if doc_id is not None:
            doc_ids = shard.doc_ids.drop_null().to_numpy()
            start = np.searchsorted(doc_ids, doc_id)
            end = np.searchsorted(doc_ids, doc_id, "right")
        bounds = shard.bounds[start : end + 1]
        ids = shard.grammar.expand(int(bounds[0]), int(bounds[-1])).astype(
            "<u4", copy=False
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:end],
                "start": index_entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": tasks.binary_array(ids, (bounds - bounds[0]) * ids.itemsize),
            }
        )


def read_tokens(
    spark: SparkSession, folder: str, doc_id: int | None = None
) -> DataFrame:
    """Read all documents written by ``write_tokens``, or look up ``doc_id`` through the index.

    Returns ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` (token ids
    packed as little-endian unsigned 32-bit integers).
    """
    index = spark.read.parquet(f"{folder}/index")
    if doc_id is not None:
        index = index.filter(col("first_id") <= doc_id).filter(
            col("last_id").isNull() | (col("last_id") >= doc_id)
        )
    shards = index.select("file", "offset", "start").repartitionByRange(
        parallelism(spark), "start"
    )
    reader = functools.partial(
        _read_shards, folder=Location(spark, folder).uri(), doc_id=doc_id
    )
    return tasks.map_batches(
        shards, reader, "doc_id long, start long, n_tokens long, ids binary"
    )
