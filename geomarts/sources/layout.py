"""Bucket and sort tables by their lookup key so that small lookups can skip most of the data.

A layout is a SQL expression that maps each row to an integer *clustering key* (``_place``), such
as an ID, a day or the hash of a name. Rows are partitioned into buckets by a hash of this key and
sorted by it within each file. A lookup then reads only the buckets of the requested keys, and
Parquet skips the pages that fall outside a small set of ranges.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, xxhash64

# Limits on lookup filter size. A coarser filter scans more data but yields the same lookup result.
MAX_LISTED_PLACES = 20_000
MAX_RANGES = 32
_PAGE_ROWS = 2000
_HASH_LAYOUT_PATTERN = re.compile(r"xxhash64\([^()]*\)")


def _place(layout: str) -> Column:
    return expr(layout).cast("long")


def _bucket(cluster_key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(cluster_key), lit(num_buckets)).cast("int")


def build_bucketed_writer(
    df: DataFrame, layout: str, num_buckets: int
) -> DataFrameWriter:
    """Return a writer that adds a ``_place`` column and partitions the output by ``_bucket``."""
    cluster_key = _place(layout)
    bucketed_df = df.withColumns(
        {"_place": cluster_key, "_bucket": _bucket(cluster_key, num_buckets)}
    )
    sorted_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
        "_bucket", "_place"
    )
    return sorted_df.write.partitionBy("_bucket").option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )


def _build_range_filter(lows: np.ndarray, highs: np.ndarray) -> Column:
    """Merge sorted ranges into a filter of at most ``MAX_RANGES``, split at the widest gaps."""
    gaps = lows[1:].astype(float) - highs[:-1]
    split_indices = np.sort(np.argsort(-gaps)[: MAX_RANGES - 1])
    ranges = zip(lows[[0, *(split_indices + 1)]], highs[[*split_indices, -1]])
    return expr(
        " OR ".join(f"_place >= {low} AND _place <= {high}" for low, high in ranges)
    )


def near(keys: DataFrame, layout: str, num_buckets: int) -> Column:
    """Build a pushdown filter for a bucketed table that keeps at least the rows matching ``keys``.

    Keys whose layout expression is null match nothing.
    """
    cluster_key = col("place")
    cluster_keys_df = keys.select(_place(layout).alias("place")).dropna()
    distinct_keys_df = cluster_keys_df.distinct().withColumn(
        "bucket", _bucket(cluster_key, num_buckets)
    )
    collected_keys = (
        distinct_keys_df.sort(cluster_key).limit(MAX_LISTED_PLACES + 1).toArrow()
    )
    if not collected_keys.num_rows:
        return lit(False)
    if collected_keys.num_rows <= MAX_LISTED_PLACES:
        bucket_ids = ", ".join(map(str, collected_keys["bucket"].unique().to_pylist()))
        key_values = collected_keys["place"].to_numpy()
        return expr(f"_bucket IN ({bucket_ids})") & _build_range_filter(
            key_values, key_values
        )
    if _HASH_LAYOUT_PATTERN.fullmatch(layout):
        # This many hashes leave no wide gaps to skip, so avoid two more scans of the keys.
        return lit(True)
    low, high = cluster_keys_df.agg(F.min(cluster_key), F.max(cluster_key)).first()
    bin_id = shiftright(
        cluster_key, min(((high - low) // MAX_LISTED_PLACES).bit_length(), 63)
    )
    ranges = cluster_keys_df.groupBy(bin_id).agg(
        F.min(cluster_key).alias("low"), F.max(cluster_key).alias("high")
    )
    ranges = ranges.toArrow().sort_by("low")
    return _build_range_filter(ranges["low"].to_numpy(), ranges["high"].to_numpy())
