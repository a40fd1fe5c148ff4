"""Global prefix sums that avoid shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from geomarts.operators.skew import parallelism
from geomarts.sources.scratch import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each name and integer expression in ``sums``.

    Rows are range-partitioned by ``order_by`` and materialized so that retries cannot change the
    partitions. Per-partition totals give each partition its offset, which is added to a window sum
    within the partition. Tied rows are ordered arbitrarily and may span partitions. ``df`` is read
    twice, so it should be cheap to compute or already materialized.
    """
    n_partitions = parallelism(df.sparkSession)
    partitioned = df.withColumn("_origin", spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        n_partitions, *order_by, "_origin"
    ).drop("_origin")
    ranges = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )

    totals = ranges.groupBy("_range").agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(*_PRECEDING_ROWS)
    offset = struct(*(F.sum(name).over(preceding_ranges).alias(name) for name in sums))
    offsets = totals.select("_range", offset.alias("_offset"))

    preceding_rows = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*_PRECEDING_ROWS)
    )
    prefix_sums = {
        name: zeroifnull(col("_offset")[name])
        + zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    }
    with_offsets = ranges.repartitionById(n_partitions, "_range").join(
        broadcast(offsets), "_range"
    )
    return with_offsets.withColumns(prefix_sums).select(*df.columns, *sums)
