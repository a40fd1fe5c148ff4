"""Exact nearest-neighbour join between points and a lookup table of cities or other sites.

A grid index maps each cell to the few candidate sites that could be nearest to a point in it.
Points are joined on their cell, and distances are computed only for those candidates. If the table
is within the size limits below, the index is broadcast and the points are never shuffled.
Otherwise, Spark builds and joins a distributed index.

Both strategies use the same pruning rule. For a cell with centre ``c`` and radius ``r`` on the
unit sphere, site ``b`` dominates site ``s`` (is nearer everywhere in the cell) if
``|c - s|^2 - |c - b|^2 > 2 r |b - s|``. A site is pruned if it is dominated by each of the ``k``
distinctly named sites nearest to the centre.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    exists,
    expr,
    floor,
    least,
    lit,
    struct,
    transform,
    when,
)

from geomarts.functions.geo import (
    distance_km,
    half_chord,
    unit_vectors,
    is_valid_position,
)
from geomarts.operators.sequences import first_row, top_rows
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

MAX_BROADCAST_SITES = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20

_SPLIT_FACTOR = 8
_TIER_DEGREES = tuple(8 / _SPLIT_FACTOR**tier for tier in range(4))
_DESCENT_DEGREES = (128, 32, 8, 2, 1 / 2, 1 / 8, 1 / 32)
_ROW_STRIDE = 2**20
_TIER_STRIDE = 2**40
_EPSILON = 1e-12


@dataclass(frozen=True)
class Sites:
    """A lookup table of sites. Distance ties are broken by the row's columns, ascending."""

    rows: DataFrame
    name: str
    lat: str
    lon: str
    _indexes: dict[int, _TieredIndex | None] = field(
        default_factory=dict, init=False, repr=False
    )

    def broadcast_index(self, k: int) -> _TieredIndex | None:
        """Return the cached index for the ``k`` nearest names; None if too large to broadcast."""
        if k not in self._indexes:
            self._indexes[k] = _broadcast_index(self, k)
        return self._indexes[k]

    def usable(self) -> DataFrame:
        """Return the rows with a non-null name and a valid position."""
        return self.rows.filter(
            col(self.name).isNotNull() & is_valid_position(self.lat, self.lon)
        )


def with_candidates(
    points: DataFrame, sites: Sites, lat: str, lon: str, k: int = 1, how: str = "left"
) -> DataFrame:
    """Add ``candidates``: an array of ``(distance_km, site)`` including the ``k`` nearest names.

    Use ``array_min`` to get the nearest site. The array is null if the point has no valid position
    or no site is usable; ``how="inner"`` drops those points instead.
    """
    is_valid = is_valid_position(lat, lon)
    index = sites.broadcast_index(k)
    if index is not None:
        keyed = points.withColumn(
            "_cell", when(is_valid, index.cell(lat, lon)).otherwise(-1)
        )
        joined = keyed.join(broadcast(index.cells), "_cell", how)
    else:
        finest_cell = expr(_cell_sql(lat, lon, _DESCENT_DEGREES[-1]))
        keyed = points.withColumn("_cell", when(is_valid, finest_cell))
        occupied_cells = materialize(keyed.select("_cell").dropna().distinct(), "cells")
        joined = lookup_join(
            keyed, _distributed_index(occupied_cells, sites, k), ["_cell"], how
        )

    def with_distance(site: Column) -> Column:
        distance = distance_km(lat, lon, site[sites.lat], site[sites.lon])
        return struct(distance.alias("distance_km"), site.alias("site"))

    return joined.select(
        *points.columns, transform("_sites", with_distance).alias("candidates")
    )


def with_nearest(
    points: DataFrame, sites: Sites, lat: str, lon: str, how: str = "left"
) -> DataFrame:
    """Add the columns of each point's nearest site, and ``distance_km``."""
    return (
        with_candidates(points, sites, lat, lon, how=how)
        .withColumn("_nearest", array_min("candidates"))
        .select(*points.columns, "_nearest.site.*", "_nearest.distance_km")
    )


def _cell_sql(lat: str, lon: str, degrees: float) -> str:
    row = f"floor((`{lat}` + 90) / {degrees}D)"
    column = f"floor((`{lon}` + 180) / {degrees}D)"
    return f"coalesce({row} * {_ROW_STRIDE} + {column}, -1)"


def _cell_radius(degrees: float) -> float:
    return math.radians(degrees) / math.sqrt(2)


@dataclass(frozen=True)
class _TieredIndex:
    """A global grid index of candidate sites. Dense cells are subdivided into finer tiers."""

    cells: DataFrame
    split_cells: list[list[int]]

    def cell(self, lat: str, lon: str) -> Column:
        def build_sql(tier: int) -> str:
            cell = _cell_sql(lat, lon, _TIER_DEGREES[tier])
            key = f"{cell} + {tier * _TIER_STRIDE}"
            splits = self.split_cells[tier]
            if not splits:
                return key
            return f"if({cell} IN ({', '.join(map(str, splits))}), {build_sql(tier + 1)}, {key})"

        return expr(build_sql(0))


def _cell_block(row: int, column: int, rows: int, columns: int) -> np.ndarray:
    return np.add.outer(
        (row + np.arange(rows)) * _ROW_STRIDE, column + np.arange(columns)
    ).ravel()


def _candidate_mask(
    cells: np.ndarray, degrees: float, vectors: np.ndarray, names: np.ndarray, k: int
) -> np.ndarray:
    """Return a boolean cell-by-site matrix that is true where the site cannot be pruned."""
    row, column = np.divmod(cells, _ROW_STRIDE)
    centres = unit_vectors((row + 0.5) * degrees - 90, (column + 0.5) * degrees - 180)
    similarity = np.einsum("ci,si->cs", centres, vectors)
    mask = np.zeros(similarity.shape, bool)
    remaining = similarity.copy()
    for _ in range(k):
        nearest = remaining.argmax(axis=1)
        margin = remaining.max(axis=1, keepdims=True) - similarity
        unique_nearest, inverse = np.unique(nearest, return_inverse=True)
        site_distance = np.linalg.norm(vectors[unique_nearest, None] - vectors, axis=2)[
            inverse
        ]
        mask |= margin <= _cell_radius(degrees) * site_distance + _EPSILON
        remaining[names[nearest, None] == names] = -np.inf
    return mask


def _broadcast_index(sites: Sites, k: int) -> _TieredIndex | None:
    """Build the grid index on the driver, or return None if it is too large to broadcast."""
    table = sites.usable().limit(MAX_BROADCAST_SITES + 1).toArrow()
    if table.num_rows > MAX_BROADCAST_SITES:
        return None
    lat = table[sites.lat].to_numpy()
    lon = table[sites.lon].to_numpy()
    vectors = unit_vectors(lat, lon)
    names = table[sites.name].combine_chunks().dictionary_encode().indices.to_numpy()

    root_cells = _cell_block(
        0, 0, int(180 / _TIER_DEGREES[0]) + 1, int(360 / _TIER_DEGREES[0]) + 1
    )
    blocks = [(root_cells, np.arange(table.num_rows))] if table.num_rows else []
    leaves, split_cells = {}, []
    for tier, degrees in enumerate(_TIER_DEGREES):
        candidates = {
            cell: indices[mask]
            for block, indices in blocks
            for cell, mask in zip(
                block.tolist(),
                _candidate_mask(block, degrees, vectors[indices], names[indices], k),
            )
        }
        # Points cluster around sites, so only cells that contain a site are worth splitting.
        site_cells = set((lat + 90) // degrees * _ROW_STRIDE + (lon + 180) // degrees)
        dense = [
            cell
            for cell in candidates
            if cell in site_cells and len(candidates[cell]) > k + 1
        ]
        max_splits = 0 if degrees == _TIER_DEGREES[-1] else 32 + table.num_rows // 8
        split_cells.append(
            heapq.nlargest(max_splits, dense, key=lambda cell: len(candidates[cell]))
        )
        blocks = [
            (_child_cells(cell), candidates.pop(cell)) for cell in split_cells[-1]
        ]
        leaves |= {
            cell + tier * _TIER_STRIDE: indices for cell, indices in candidates.items()
        }

    cells = _cell_table(leaves, table)
    if cells.nbytes > MAX_BROADCAST_BYTES:
        return None
    return _TieredIndex(sites.rows.sparkSession.createDataFrame(cells), split_cells)


def _child_cells(cell: int) -> np.ndarray:
    row, column = divmod(cell, _ROW_STRIDE)
    return _cell_block(
        row * _SPLIT_FACTOR, column * _SPLIT_FACTOR, _SPLIT_FACTOR, _SPLIT_FACTOR
    )


def _cell_table(candidates: dict[int, np.ndarray], sites: pa.Table) -> pa.Table:
    """Build one row per cell with its candidate sites, given their row indices in ``sites``."""
    indices = np.concatenate([np.empty(0, np.int64), *candidates.values()])
    columns = [column.combine_chunks().take(indices) for column in sites.columns]
    offsets = np.cumsum([0, *map(len, candidates.values())], dtype=np.int32)
    rows = pa.StructArray.from_arrays(columns, sites.schema.names)
    site_lists = pa.ListArray.from_arrays(offsets, rows)
    return pa.table(
        {"_cell": pa.array(list(candidates), pa.int64()), "_sites": site_lists}
    )


def _distributed_index(occupied_cells: DataFrame, sites: Sites, k: int) -> DataFrame:
    """Build candidate lists for the occupied cells, pruning from the coarsest grid level down."""
    row = expr(f"_cell DIV {_ROW_STRIDE}")
    column = col("_cell") % _ROW_STRIDE

    def ancestor_cell(degrees: float) -> Column:
        factor = degrees / _DESCENT_DEGREES[-1]
        return floor(row / factor) * _ROW_STRIDE + floor(column / factor)

    site = col("_site")
    root_cell = lit(0).cast("bigint").alias("_cell")
    candidates = sites.usable().distinct().select(root_cell, struct("*").alias("_site"))
    for degrees in _DESCENT_DEGREES:
        children = occupied_cells.select(
            ancestor_cell(4 * degrees).alias("_parent"),
            ancestor_cell(degrees).alias("_cell"),
        ).distinct()
        centre = (row + 0.5) * degrees - 90, (column + 0.5) * degrees - 180
        pairs = lookup_join(
            candidates.withColumnRenamed("_cell", "_parent"), children, ["_parent"]
        )
        chord = 2 * half_chord(
            least(centre[0], lit(90)), centre[1], *_position(site, sites)
        )
        pairs = pairs.select("_cell", "_site", chord.alias("_chord"))
        candidates = materialize(
            _prune_candidates(pairs, sites, degrees, k), "site-lists"
        )
    return candidates.groupBy("_cell").agg(collect_list("_site").alias("_sites"))


def _position(site: Column, sites: Sites) -> tuple[Column, Column]:
    return site[sites.lat], site[sites.lon]


def _prune_candidates(
    candidates: DataFrame, sites: Sites, degrees: float, k: int
) -> DataFrame:
    named = candidates.withColumn("_name", col("_site")[sites.name])
    order = ["_chord", "_site"]
    nearest_sites = (
        top_rows(first_row(named, ["_cell", "_name"], order), ["_cell"], order, k)
        .groupBy("_cell")
        .agg(collect_list(struct("_site", "_chord")).alias("_leaders"))
    )

    def not_dominated_by(nearest: Column) -> Column:
        site_distance = 2 * half_chord(
            *_position(nearest["_site"], sites), *_position(col("_site"), sites)
        )
        margin = col("_chord") ** 2 - nearest["_chord"] ** 2
        return margin <= 2 * _cell_radius(degrees) * site_distance + _EPSILON

    joined = lookup_join(candidates, nearest_sites, ["_cell"])
    return joined.filter(exists("_leaders", not_dominated_by)).select("_cell", "_site")
