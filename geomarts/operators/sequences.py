"""Window operations over groups that may be too large for one task.

A plain window sends a whole group to one task. These operators split each group into blocks
(contiguous ranges of the sort order), process the blocks in parallel, and combine only one or two
rows per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from geomarts.functions.columns import ColumnOrName
from geomarts.sources.scratch import materialize

_RANGE_KEYS = ["_group", "_range"]


def top_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For small ``k``, Spark applies the limit before the shuffle, so group size doesn't matter.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def first_row(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(rows, group, order, 1).drop("rank")


def with_previous(
    rows: DataFrame,
    key: str,
    block_cols: Sequence[ColumnOrName],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` lagged by one row, null for each key's first row.

    Within a key, rows with equal ``block_cols`` must be contiguous when sorted by ``order``.
    """
    values = struct(*columns)
    block_window = Window.partitionBy(key, *block_cols).orderBy(*order)
    has_previous = col("previous").isNotNull()
    is_interior = has_previous & col("_next").isNotNull()
    # The first and last rows of a key's blocks share a partition. Interior rows stay split by block.
    boundary_window = Window.partitionBy(
        key, when(is_interior, F.hash(*block_cols))
    ).orderBy(*order, has_previous)
    return (
        rows.withColumns(
            {
                "previous": lag(values).over(block_window),
                "_next": lead(lit(1)).over(block_window),
            }
        )
        .withColumn("previous", coalesce("previous", lag(values).over(boundary_window)))
        .drop("_next")
    )


def with_running_total(
    rows: DataFrame,
    key: str,
    block: Column,
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row.

    ``block`` must be non-null and non-decreasing in ``order``. ``rows`` is read twice.
    """
    with_block = rows.withColumn("_block", block)
    cumulative_total = F.sum("_total").over(Window.partitionBy(key).orderBy("_block"))
    offsets = (
        with_block.groupBy(key, "_block")
        .agg(F.sum(value).alias("_total"))
        .select(key, "_block", (cumulative_total - col("_total")).alias("_offset"))
    )
    block_running_total = F.sum(value).over(
        Window.partitionBy(key, "_block").orderBy(*order)
    )
    joined = with_block.join(offsets, [key, "_block"])
    return joined.select(
        *rows.columns, (col("_offset") + block_running_total).alias(output_col)
    )


def _partition_by_range(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows tagged with their ``_range`` partition, and per-range counts and offsets.

    A group has at most one range per shuffle partition, which bounds the window size.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumns(
        {"_group": struct(lit(True), *group), "_range": spark_partition_id()}
    )
    partitioned = materialize(partitioned, "ranges")
    group_window = Window.partitionBy("_group")
    range_stats = (
        partitioned.groupBy(*_RANGE_KEYS)
        .agg(count("*").alias("_rows"))
        .withColumn("_group_rows", F.sum("_rows").over(group_window))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows"),
        )
    )
    return partitioned, range_stats


def _row_number_with_offset(order: Sequence[ColumnOrName]) -> Column:
    return col("_before") + row_number().over(
        Window.partitionBy(*_RANGE_KEYS).orderBy(*order)
    )


def with_global_row_number(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``: a 1-based row number over the whole DataFrame, sorted by ``order``."""
    partitioned, range_stats = _partition_by_range(rows, [], order)
    return partitioned.join(range_stats, _RANGE_KEYS).select(
        *rows.columns, _row_number_with_offset(order).alias("position")
    )


def limit_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    limit_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the first ``limit_fn(group_size)`` rows per group, for limits and groups of any size.

    Rows are range-partitioned and counted. Ranges entirely within the limit are kept whole, and
    only the range that crosses the limit is ranked. Null keys form their own group.
    """
    partitioned, range_stats = _partition_by_range(rows, group, order)
    limit = limit_fn(col("_group_rows"))
    offset = col("_before")
    within_limit = offset + col("_rows") <= limit
    full_range_rows = partitioned.join(
        range_stats.filter(within_limit), _RANGE_KEYS, "left_semi"
    )
    partial_range_rows = (
        partitioned.join(
            range_stats.filter(~within_limit & (offset < limit)), _RANGE_KEYS
        )
        .withColumn("_position", _row_number_with_offset(order))
        .filter(col("_position") <= limit)
    )
    return full_range_rows.select(*rows.columns).unionByName(
        partial_range_rows.select(*rows.columns)
    )
