"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import collections
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Caps the number of hot keys collected to the driver. Any key beyond the cap holds less than
# 1/2000 of the rows and is joined without salting.
MAX_HOT_KEYS = 2000
LOOKUP_SLICE_ROWS = 50_000
PAIR_SLICE_ROWS = 500
MAX_BROADCAST_BYTES = 64 * 2**20


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(8),
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda item: _estimate_value_bytes(item, kind.elementType)
        )
        return (
            zeroifnull(aggregate(sizes, lit(0).cast("long"), lambda acc, x: acc + x))
            + 24
        )
    if isinstance(kind, StringType | BinaryType):
        return zeroifnull(octet_length(value)).cast("long") + 8
    return lit(8)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Scan ``df`` and return whether it is small enough to broadcast. Maps are not supported."""
    size_bytes = (
        df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0
    )
    return size_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)


class SaltedRows:
    """A DataFrame prepared for joins on ``keys``, with hot keys split into salt buckets (slices).

    The constructor counts rows per key in one scan of the key columns. A join replicates the other
    side's rows for every salt value of their key, so results match an unsalted join exactly.
    ``tasks`` sets the target parallelism and defaults to the session's shuffle parallelism.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        slice_rows: int | None = None,
        tasks: int | None = None,
    ):
        self.rows = df
        self.keys = list(keys)
        self._tasks = tasks or parallelism(df.sparkSession)
        # Cast first: equal keys only have the same hash if they have the same type.
        dtypes = dict(df.dtypes)
        self._key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
        self._slices = self._slices_of_key(slice_rows or LOOKUP_SLICE_ROWS)

    def _slices_of_key(self, slice_rows: int) -> Column | None:
        """Return the salt bucket count per key (a power of four), or None if no key is hot."""
        hot_key_counts = (
            self.rows.groupBy(self._key_hash).count().filter(col("count") > slice_rows)
        )
        tiers = collections.defaultdict(list)
        for key_hash, row_count in (
            hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
        ):
            target_salts = min(row_count / slice_rows, 4 * self._tasks)
            tiers[4 ** math.ceil(math.log(target_salts, 4))].append(key_hash)
        cases = [
            when(self._key_hash.isin(hashes), num_salts)
            for num_salts, hashes in tiers.items()
        ]
        return coalesce(*cases, lit(1)) if cases else None

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is salted."""
        return self._slices is not None

    @property
    def is_hot(self) -> Column:
        """A boolean column that is true for rows whose key is salted."""
        return lit(False) if self._slices is None else self._slices > 1

    def _sliced(
        self, df: DataFrame, other: DataFrame, name: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt ``df`` and replicate ``other`` per salt value; return both and any added join key."""
        if self._slices is None:
            return df, other, []
        # The partition id spreads duplicate rows. Unlike a random salt, it is stable across retries.
        row_hash = F.hash("*", spark_partition_id())
        salt = when(self._slices == 1, 0).otherwise(pmod(row_hash, self._slices))
        all_salts = explode(sequence(lit(0), self._slices - 1))
        return df.withColumn(name, salt), other.withColumn(name, all_salts), [name]

    def join(
        self,
        other: DataFrame | SaltedRows,
        how: str = "inner",
        *,
        fans_out: bool = False,
    ) -> DataFrame:
        """Join with ``other``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        In an inner join, ``other`` may also be salted to handle skew on both sides.
        Set ``fans_out`` if the join outputs far more rows than it reads. Both inputs are then
        repartitioned across all tasks, even if they are small enough for Spark to coalesce.
        """
        both_salted = isinstance(other, SaltedRows)
        if both_salted and how != "inner":
            raise ValueError("only an inner join can be salted on both sides")
        left, right, salt_cols = self._sliced(
            self.rows, other.rows if both_salted else other, "_slice"
        )
        if both_salted:
            right, left, other_salt_cols = other._sliced(right, left, "_other_slice")
            salt_cols += other_salt_cols
        join_keys = [*self.keys, *salt_cols]
        if fans_out:
            left = left.repartition(self._tasks, *join_keys)
            right = right.repartition(self._tasks, *join_keys)
        return left.join(right, join_keys, how).drop(*salt_cols)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension with few rows per key (e.g. events to users), salting hot keys.

    ``facts`` is read twice.
    """
    return SaltedRows(facts, keys).join(dimension, how)


def dimension_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    fits: bool | None = None,
) -> DataFrame:
    """Broadcast ``dimension`` if it fits, to avoid shuffling ``facts``; else use ``lookup_join``.

    ``fits`` is a precomputed ``fits_broadcast`` result, for callers that join one table many times.
    """
    if fits is None:
        fits = fits_broadcast(dimension)
    if fits:
        return facts.join(broadcast(dimension), list(keys), how)
    return lookup_join(facts, dimension, keys, how)


def pair_join(
    df: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    *,
    lopsided: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run a many-to-many join, salting hot keys to spread their output across tasks.

    ``df`` is read twice. Set ``lopsided`` if a key can be hot in ``others`` but not in ``df``;
    ``others`` is then also scanned for hot keys and salted.
    """
    right = SaltedRows(others, keys) if lopsided else others
    return SaltedRows(df, keys, PAIR_SLICE_ROWS, tasks).join(right, fans_out=True)
