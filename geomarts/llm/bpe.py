"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

Spark splits the texts into words and counts them, and each distinct word is tokenized once. The
most frequent words, up to a fixed byte budget, are dictionary-encoded with a broadcast join, so
hot keys are never shuffled and each text shrinks to about a third of its size. The unbounded long
tail goes through a shuffle join and is collected by position. Finally, the codes and rare-word
placeholders are expanded to token ids.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from geomarts.llm import varints
from geomarts.llm.documents import text_or_empty
from geomarts.llm.tasks import (
    Batches,
    binary_array,
    bytes_and_offsets,
    map_batches,
    chunk_by_size,
    rebatch_by_group,
)
from geomarts.llm.tokenizer import load_tokenizer, split_words, word_tokenizer
from geomarts.sources.scratch import materialize

FREQUENT_WORD_BYTES = 24 * 2**20
_ROW_OVERHEAD_BYTES = 32
_EXPANSION_CHUNK_BYTES = 2**18
# Number of items looked up per row, since a row costs far more than a hash table probe.
_LOOKUP_CHUNK_SIZE = 16
# Placeholder code for a rare word. Codes for frequent words start at 1.
_RARE_WORD_PLACEHOLDER = b"\0"


def _encode_words(batches: Batches, tokenizer: Broadcast[str]) -> Batches:
    for batch in batches:
        ids = word_tokenizer(tokenizer.value).encode_words(batch["word"])
        yield batch.append_column("ids", ids)


def build_word_table(docs: DataFrame, tokenizer: Broadcast[str]) -> DataFrame:
    """Materialize each distinct ``word`` with its frequency (``uses``) and packed token ``ids``."""
    words = docs.select(explode(split_words(text_or_empty())).alias("word"))
    counts = words.groupBy("word").agg(count("*").alias("uses"))
    encoder = functools.partial(_encode_words, tokenizer=tokenizer)
    return materialize(
        map_batches(counts, encoder, "word string, uses long, ids binary"), "words"
    )


def _add_codes(batches: Batches) -> Batches:
    next_code = 1
    for batch in batches:
        codes = varints.pack(np.arange(next_code, next_code + len(batch)))
        yield batch.append_column("code", binary_array(*codes))
        next_code += len(batch)


def _select_frequent_words(word_table: DataFrame, max_bytes: int) -> DataFrame:
    """Select the top words that fit in ``max_bytes``; the most frequent get the shortest ``code``.

    The cutoff is computed from a histogram of at most 512 frequency buckets.
    """
    bucket = floor(8 * log2("uses"))
    selected = word_table
    row_bytes = (
        octet_length("word").cast("long") + octet_length("ids") + _ROW_OVERHEAD_BYTES
    )
    for bucket_id, bucket_bytes in sorted(
        word_table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            selected = word_table.filter(bucket > bucket_id)
            break
    ranked = selected.repartition(1).sortWithinPartitions(desc("uses")).drop("uses")
    with_codes = map_batches(ranked, _add_codes, "word string, ids binary, code binary")
    return materialize(with_codes, "frequent-words")


def _lookup_items(rows: DataFrame, lookup: DataFrame, default: bytes) -> DataFrame:
    """Join each row's ``items`` to a small lookup table, using ``default`` for unmatched items.

    Returns one row per chunk of items, with its index as ``place`` and the concatenated values as
    ``value``. Broadcast joins keep a row's chunks adjacent and in order, so they can be reassembled
    without a shuffle. ``row`` is set only on the first chunk, which even an empty row has.
    """
    chunk_index = col("place")
    last_index = size("items") - 1
    starts = posexplode(
        sequence(lit(0), greatest(last_index, lit(0)), lit(_LOOKUP_CHUNK_SIZE))
    )
    chunks = rows.select("row", "items", starts.alias("place", "start"))
    # Spark concatenates strings without first copying each, and doesn't validate their bytes.
    lookup = lookup.toDF("key", "value").withColumn(
        "value", col("value").cast("string")
    )
    values = []
    for offset in range(_LOOKUP_CHUNK_SIZE):
        key = f"key_{offset}"
        value = f"value_{offset}"
        item_index = col("start") + offset
        join_condition = get("items", item_index) == col(key)
        chunks = chunks.join(broadcast(lookup.toDF(key, value)), join_condition, "left")
        fallback = when(item_index <= last_index, lit(default).cast("string"))
        values.append(coalesce(value, fallback) if default else value)
    concatenated = concat_ws("", *values).cast("binary").alias("value")
    return chunks.select(
        when(chunk_index == 0, col("row")).alias("row"), chunk_index, concatenated
    )


def _concat_codes(batches: Batches) -> Batches:
    for batch, bounds in rebatch_by_group(batches, "place"):
        rows = batch["row"].take(bounds[:-1])
        data, offsets = bytes_and_offsets(batch["value"])
        code_values, code_ends = varints.unpack(data)
        rare_indices = np.flatnonzero(code_values == 0)
        rare_offsets = np.searchsorted(code_ends[rare_indices], offsets[bounds]).astype(
            np.int32
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, rows.field("items").flatten().take(rare_indices)
        )
        codes = binary_array(data, offsets[bounds])
        yield pa.record_batch(
            {"doc_id": rows.field("doc_id"), "codes": codes, "rare": rare_words}
        )


def _dictionary_encode_texts(docs: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Materialize each row with a unique ``number``, its word ``codes`` and its ``rare`` words."""
    words = docs.select(
        col("doc_id").cast("long"), split_words(text_or_empty()).alias("items")
    )
    rows = words.withColumn("row", struct("doc_id", "items"))
    chunks = _lookup_items(
        rows, frequent_words.select("word", "code"), _RARE_WORD_PLACEHOLDER
    )
    encoded = map_batches(
        chunks, _concat_codes, "doc_id long, codes binary, rare array<string>"
    )
    # Each partition is committed by exactly one task attempt, so ids are unique despite retries.
    return materialize(
        encoded.withColumn("number", monotonically_increasing_id()), "coded-texts"
    )


def _lookup_rare_word_ids(encoded: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return ``number`` and ``rare_ids``, the token ids of a row's rare words in order."""
    words = encoded.select("number", posexplode("rare").alias("place", "word"))
    matched = (
        words.join(word_table, "word")
        .select("number", "place", "ids")
        .repartition("number")
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    return materialize(
        matched.groupBy("number").agg(ordered_ids.alias("rare_ids")), "rare-ids"
    )


def _expand_codes_to_ids(
    batches: Batches, ids_by_code: Broadcast[pa.Array], id_type: np.dtype
) -> Batches:
    for batch in batches:
        id_lookup = pa.concat_arrays([ids_by_code.value, batch["rare_ids"].flatten()])
        next_rare_code = len(ids_by_code.value) + 1
        for row_slice in chunk_by_size(
            pc.binary_length(batch["codes"]).to_numpy(), _EXPANSION_CHUNK_BYTES
        ):
            chunk = batch[row_slice]
            data, offsets = bytes_and_offsets(chunk["codes"])
            code_values, code_ends = varints.unpack(data)
            rare_indices = np.flatnonzero(code_values == 0)
            code_values[rare_indices] = next_rare_code + np.arange(len(rare_indices))
            next_rare_code += len(rare_indices)
            ids, id_offsets = bytes_and_offsets(id_lookup.take(code_values - 1))
            list_offsets = (
                id_offsets[np.searchsorted(code_ends, offsets)] // id_type.itemsize
            ).astype(np.int32)
            id_lists = pa.ListArray.from_arrays(
                list_offsets, ids.view(id_type).astype(np.int32)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    frequent_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row, exactly as the tokenizer encodes its whole text.

    No special tokens are added, and nothing is truncated or padded. ``frequent_bytes`` limits the
    broadcast size and doesn't affect the result. Null and empty texts have no ids. Duplicate rows
    and rows with a null id are each encoded, other columns are ignored, and empty input gives
    empty output.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    word_table = build_word_table(docs, tokenizer)
    frequent_words = _select_frequent_words(word_table, frequent_bytes)
    encoded = _dictionary_encode_texts(docs, frequent_words)
    joined = encoded.drop("rare").join(
        _lookup_rare_word_ids(encoded, word_table), "number", "left"
    )

    ids_by_code = (
        frequent_words.sort(length("code"), "code").select("ids").toArrow()["ids"]
    )
    expand_codes = functools.partial(
        _expand_codes_to_ids,
        ids_by_code=docs.sparkSession.sparkContext.broadcast(
            ids_by_code.combine_chunks()
        ),
        id_type=word_tokenizer(tokenizer.value).id_type,
    )
    return map_batches(joined, expand_codes, "doc_id long, ids array<int>")


def build_vocab_table(
    spark: SparkSession, tokenizer_path: str | None = None
) -> DataFrame:
    """Materialize the vocabulary as ``id`` and ``piece``, the token's bytes."""
    pieces = word_tokenizer(load_tokenizer(spark, tokenizer_path).value).pieces
    ids = np.arange(len(pieces), dtype=np.int32)
    return materialize(
        spark.createDataFrame(pa.table({"id": ids, "piece": pieces})), "pieces"
    )


def _concat_pieces(batches: Batches) -> Batches:
    for batch, bounds in rebatch_by_group(batches, "place"):
        data, offsets = bytes_and_offsets(batch["value"])
        text_bytes = binary_array(data, offsets[bounds])
        try:
            texts = text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )
        yield pa.record_batch({"row": batch["row"].take(bounds[:-1]), "text": texts})


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    As in the tokenizer, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids are
    skipped too, and a null or empty list decodes to an empty string. Each input row, duplicate or
    not, gives one output row that keeps all other columns except an existing ``text``.
    """
    other_columns = encoded.drop("ids", "text").columns
    passthrough = [
        col("`" + name.replace("`", "``") + "`") for name in other_columns
    ] or [lit(0)]
    rows = encoded.select(struct(*passthrough).alias("row"), col("ids").alias("items"))
    pieces = _lookup_items(
        rows, build_vocab_table(encoded.sparkSession, tokenizer_path), b""
    )
    schema = StructType([pieces.schema["row"]]).add("text", StringType())
    texts = map_batches(pieces, _concat_pieces, schema)
    return texts.select("row.*", "text") if other_columns else texts.select("text")
