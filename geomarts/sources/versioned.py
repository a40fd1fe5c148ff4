"""Merge-on-read Parquet tables with upsert support for the incremental and streaming jobs.

Parquet files are immutable, and rewriting a large table for each small batch is too expensive.
Instead, an update writes only its changed rows to a new version folder, ``<table>/v=<n>``, and
readers take the latest version of each key. Version folders are compacted as they accumulate.

An update is committed once its commit file exists under ``_commits``. As a result, a job's tables
change atomically, an interrupted update can simply be retried, and a committed label is never
applied twice. Only one job may write to a root at a time.

Tables used for lookups have a ``layout`` (see ``sources.layout``), which must derive from the key.

Columns whose names start with an underscore are internal to the job and hidden from readers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rank, struct, when
from pyspark.sql.types import StructType

from geomarts.operators.skew import dimension_join
from geomarts.sources.files import Location
from geomarts.sources.layout import build_bucketed_writer, near
from geomarts.sources.marts import IncompleteTableError
from geomarts.sources.scratch import empty_table, scratch_scope

MAX_FOLDERS = 16
# Shard commit files into folders of this size so that finding the latest never lists them all.
RECORDS_PER_FOLDER = 1000

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)-(.*)\.json")
_VERSION_FOLDER_PATTERN = re.compile(r"v=(\d+)")


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored in a commit: key, schema and active versions, oldest first."""

    key: str | None
    schema: dict
    versions: list[int]
    layout: str | None = None
    buckets: int = 1

    @property
    def has_overrides(self) -> bool:
        return self.key is not None and len(self.versions) > 1


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(col("_deleted").isNull()).drop(
        "_deleted", "_place", "_bucket", "v"
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, using null-safe equality."""
    lookup_keys = keys.toDF(*(f"_wanted_{key}" for key in keys.columns))
    join_conditions = [
        col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys.columns
    ]
    return df.join(lookup_keys, join_conditions, "left_semi")


class TableSnapshot:
    """A snapshot of the tables as of one commit, with the job's own metadata in ``notes``."""

    def __init__(self, root: Location, commit: Mapping):
        self.root = root
        self.tables = {
            name: _TableMetadata(**table)
            for name, table in commit.get("tables", {}).items()
        }
        self.notes = dict(commit.get("notes", {}))

    def _all_rows(self, name: str, table: _TableMetadata) -> DataFrame:
        base_path = (self.root / name).path
        schema = (
            StructType.fromJson(table.schema)
            .add("_deleted", "boolean")
            .add("v", "long")
        )
        if table.layout:
            schema = schema.add("_place", "long").add("_bucket", "integer")
        reader = self.root.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/v={version}" for version in table.versions)
        )

    def _newest_rows(self, name: str, table: _TableMetadata) -> DataFrame:
        df = self._all_rows(name, table)
        if not table.has_overrides:
            return df
        key, version = expr(table.key), col("v")
        deltas = df.filter(version > table.versions[0])
        latest_versions = deltas.groupBy(key.alias("_key")).agg(
            F.max(version).alias("_newest")
        )
        is_superseded = (key == col("_key")) & (version < col("_newest"))
        latest_df = df.filter(key.isNotNull()).join(
            latest_versions, is_superseded, "left_anti"
        )
        return latest_df.unionByName(df.filter(key.isNull()))

    def _absent(self, name: str, like: DataFrame | None) -> DataFrame:
        if like is None:
            raise IncompleteTableError(
                f"no table {name} has been stored under {self.root.path}"
            )
        return empty_table(self.root.spark, like.schema)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a full table. Before its first write it is empty, with the schema of ``like``."""
        if name not in self.tables:
            return self._absent(name, like)
        return _drop_tombstones(self._newest_rows(name, self.tables[name]))

    def lookup(
        self,
        name: str,
        keys: DataFrame,
        like: DataFrame | None = None,
        *,
        hot_keys: bool = False,
    ) -> DataFrame:
        """Return the rows matching ``keys``, whose columns must derive from the table's key.

        The table's layout is used to prune the scan, and ``keys`` is evaluated twice.
        Set ``hot_keys`` for skewed keys that may each match many rows; they must not be null.
        """
        if name not in self.tables:
            return self._absent(name, like)
        table = self.tables[name]
        df = self._all_rows(name, table)
        if table.layout:
            df = df.filter(near(keys, table.layout, table.buckets))
        if hot_keys:
            df = dimension_join(df, keys, keys.columns, "left_semi").select(*df.columns)
        else:
            df = _filter_by_keys(df, keys)
        if table.has_overrides:
            key = expr(table.key)
            # Rows with a null key must not be deduplicated against each other.
            key_window = Window.partitionBy(
                key, when(key.isNull(), struct("v", F.hash("*")))
            )
            version_rank = rank().over(key_window.orderBy(desc("v")))
            df = (
                df.withColumn("_age", version_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return _drop_tombstones(df)


class TableUpdate(TableSnapshot):
    """An open transaction. It reads its own writes, which others see only after the commit.

    Each write returns a DataFrame backed by the written files, so the result is cheap to reuse.
    """

    def __init__(self, root: Location, commit: Mapping, buckets: int):
        super().__init__(root, commit)
        self._buckets = buckets

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: str,
        deletes: DataFrame | None = None,
        layout: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``key`` and delete the keys in ``deletes``.

        ``key`` is a SQL expression. A null key replaces nothing; use ``struct(a, b)`` for a
        composite key, in which nulls compare equal. A key in both ``df`` and ``deletes`` is kept.
        """
        return self._add(name, df, key, deletes, layout)

    def append(self, name: str, df: DataFrame, layout: str | None = None) -> DataFrame:
        """Append rows to a table that has no key."""
        return self._add(name, df, None, None, layout)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an existing table. ``df`` may be derived from that same table."""
        self.tables[name] = self._store(name, self.tables[name], df)
        return self.read(name)

    def _store(self, name: str, table: _TableMetadata, df: DataFrame) -> _TableMetadata:
        """Write the table's next version and return metadata listing only that version."""
        version = max(table.versions, default=-1) + 1
        writer = (
            build_bucketed_writer(df, table.layout, table.buckets)
            if table.layout
            else df.write
        )
        # No commit references this folder yet, so it can only hold files from an aborted update.
        writer.parquet((self.root / name / f"v={version}").path, mode="overwrite")
        return replace(table, versions=[version])

    def _add(
        self,
        name: str,
        df: DataFrame,
        key: str | None,
        deletes: DataFrame | None,
        layout: str | None,
    ) -> DataFrame:
        table = self.tables.get(name) or _TableMetadata(
            key, {}, [], layout, self._buckets
        )
        table = replace(table, schema=df.schema.jsonValue())
        if table.versions and deletes is not None:
            tombstones = deletes.withColumn("_deleted", lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        delta = self._store(name, table, df)
        self.tables[name] = replace(delta, versions=table.versions + delta.versions)
        if len(table.versions) >= MAX_FOLDERS:
            self._merge_folders(name)
        return _drop_tombstones(self._all_rows(name, delta))

    def _merge_folders(self, name: str) -> None:
        """Compact the deltas, or the whole table once their total size reaches that of the base."""
        table = self.tables[name]
        base_size, *delta_sizes = (
            (self.root / name / f"v={v}").size() for v in table.versions
        )
        if sum(delta_sizes) >= base_size:
            self.overwrite(name, self.read(name))
        else:
            compacted_df = self._newest_rows(
                name, replace(table, versions=table.versions[1:])
            ).drop("v")
            versions = (
                table.versions[:1] + self._store(name, table, compacted_df).versions
            )
            self.tables[name] = replace(table, versions=versions)


class VersionedTables:
    """The tables of one incremental job, under one root folder.

    A table's ``buckets`` count is fixed at its first write and defaults to one per core.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.root = Location(spark, root)
        self._buckets = buckets or spark.sparkContext.defaultParallelism

    def _record(self, number: int, label: str) -> Location:
        folder = self.root / "_commits" / f"{number // RECORDS_PER_FOLDER:07d}"
        return folder / f"{number:010d}-{quote(label, safe='')}.json"

    def _updates(self) -> Iterator[tuple[int, str]]:
        """Yield the number and label of each commit, newest first."""
        for folder in reversed((self.root / "_commits").names()):
            matches = map(
                _COMMIT_FILE_PATTERN.fullmatch,
                reversed((self.root / "_commits" / folder).names()),
            )
            yield from (
                (int(match[1]), unquote(match[2])) for match in matches if match
            )

    def _newest(self) -> tuple[int, str | None, dict]:
        number, label = next(self._updates(), (-1, None))
        return (
            number,
            label,
            {} if label is None else self._record(number, label).read_json(),
        )

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [label for _, label in sorted(self._updates())]

    def current(self) -> TableSnapshot:
        """Return a snapshot as of the latest commit. It does not reflect later commits."""
        return TableSnapshot(self.root, self._newest()[2])

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table, excluding internal columns."""
        df = self.current().read(name)
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def apply(
        self,
        label: str,
        update_fn: Callable[[TableUpdate], object],
        *,
        in_order: bool = False,
    ) -> bool:
        """Run ``update_fn`` and commit, unless ``label`` is committed. Return whether it ran.

        Set ``in_order`` if only the latest label can be retried, as with streaming micro-batches.
        Scratch tables created by ``update_fn`` are deleted when it finishes.
        """
        number, latest_label, commit = self._newest()
        if label in ([latest_label] if in_order else self.labels()):
            return False
        update = TableUpdate(self.root, commit, self._buckets)
        with scratch_scope(self.root.spark):
            update_fn(update)
        tables = {name: asdict(table) for name, table in update.tables.items()}
        self._record(number + 1, label).create_json(
            {"tables": tables, "notes": update.notes}
        )
        return True

    def superseded(self) -> list[str]:
        """List the version folders that current reads no longer use, for retention cleanup."""
        return [
            (self.root / name / match[0]).path
            for name, table in self.current().tables.items()
            for match in map(
                _VERSION_FOLDER_PATTERN.fullmatch, (self.root / name).names()
            )
            if match
            and int(match[1]) < table.versions[-1]
            and int(match[1]) not in table.versions
        ]
