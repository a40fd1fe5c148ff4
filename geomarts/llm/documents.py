"""Shared corpus helpers for document keys, tokenization and joining results back to input rows.

A corpus has an integer ``doc_id`` and a string ``text``. Unless an operator says otherwise:

- Null text is treated as empty. Texts are never truncated.
- A document is identified by its id and text. Rows that match on both get the same result, and
  rows that share only the id are separate documents. Null ids sort last.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Operators work on narrow tables keyed by ``document_key`` to avoid shuffling the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from geomarts.functions.columns import let
from geomarts.operators.skew import fits_broadcast, lookup_join

MAX_BROADCAST_BYTES = 16 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which avoids a replacement for nearly every word.
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(collapse_whitespace(text), " "), "")


def word_count(text: Column) -> Column:
    """Count the tokens that ``words`` would return, without building the array."""

    def count_words(normalised: Column) -> Column:
        n_spaces = octet_length(normalised) - octet_length(
            replace(normalised, lit(" "))
        )
        return when(normalised == "", 0).otherwise(n_spaces + 1).cast("long")

    return let(trim(collapse_whitespace(text)), count_words)


def row_key(id_col: str, *content: Column | str) -> Column:
    """Build a null-safe struct join key from the id and a content hash. The key sorts by id."""
    row_id = col(id_col).cast("long")
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(*content).alias("content"),
    )


def document_key(*extra_key_cols: Column | str) -> Column:
    """Build the ``doc`` key from ``doc_id``, ``text`` and any ``extra_key_cols``."""
    return row_key("doc_id", text_or_empty(), *extra_key_cols).alias("doc")


def pack_documents(docs: DataFrame, *extra_key_cols: Column | str) -> DataFrame:
    """Select the ``doc`` key and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_key_cols), struct("*").alias("row"))


def join_by_size(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot_keys: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table, broadcasting it only if it is small enough.

    Set ``hot_keys`` if ``df`` may be skewed on the join key. Hot keys are then counted and salted,
    which scans ``df`` twice.
    """
    if fits_broadcast(lookup, MAX_BROADCAST_BYTES):
        return df.join(broadcast(lookup), key, how)
    return (
        lookup_join(df, lookup, [key], how) if hot_keys else df.join(lookup, key, how)
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, *extra_key_cols: Column | str
) -> DataFrame:
    """Return one row of ``docs`` for each kept document.

    ``decisions`` is a materialized table with columns ``doc``, ``kept`` and ``repeats``.
    """
    packed = pack_documents(docs, *extra_key_cols)
    is_kept = col("kept")
    is_repeated = col("repeats") > 1
    result = join_by_size(
        packed,
        decisions.filter(~is_kept | is_repeated).select("doc"),
        "doc",
        "left_anti",
    )
    duplicate_keys = decisions.filter(is_kept & is_repeated).select("doc")
    if not duplicate_keys.isEmpty():
        duplicates = join_by_size(packed, duplicate_keys, "doc", "left_semi")
        deduplicated = duplicates.groupBy("doc").agg(
            min_by("row", to_json("row")).alias("row")
        )
        result = result.unionByName(deduplicated)
    return result.select("row.*")
