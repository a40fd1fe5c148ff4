"""Versioned tables preserve upsert semantics across interrupted updates and compaction."""

import random
import re
import shutil

import pytest

from geomarts.sources import layout, versioned
from geomarts.sources.files import Location
from geomarts.sources.marts import IncompleteTableError
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import VersionedTables
from tests.support import (
    assert_rows,
    make_dataframe,
    physical_plan,
    count_operator_output_rows,
    collect_stage_metrics,
)

ROW_SCHEMA = "key long, value long"


@pytest.fixture
def tables(spark, tmp_path):
    return VersionedTables(spark, str(tmp_path))


def upsert(tables, label, rows, deletes=(), key="key"):
    deletes_df = make_dataframe("key long", [(value,) for value in deletes])
    upserts_df = make_dataframe(ROW_SCHEMA, rows)
    return tables.apply(
        label,
        lambda update: update.upsert("t", upserts_df, key, deletes_df, layout="key"),
    )


@pytest.mark.parametrize("first_size", [3, 30_000])
def test_full_and_partial_compaction_preserve_upserts_and_deletes(
    tables, monkeypatch, first_size
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    rng, expected = random.Random(10), {key: key for key in range(first_size)}
    upsert(tables, "first", expected.items())
    for step in range(6):
        upserts = dict.fromkeys(rng.sample(range(12), 3), -step)
        deleted_keys = rng.sample(range(12), 3)
        upsert(tables, f"step {step}", upserts.items(), deleted_keys)
        expected = {
            k: v for k, v in expected.items() if k not in deleted_keys
        } | upserts

    assert len(tables.current().tables["t"].versions) <= 3
    assert (0 in tables.current().tables["t"].versions) == (first_size > 3)
    for directory in tables.superseded():
        shutil.rmtree(directory)
    assert_rows(tables.read("t"), expected.items())
    result_df = tables.current().lookup(
        "t", make_dataframe("key long", [(key,) for key in range(9)])
    )
    assert_rows(result_df, [row for row in expected.items() if row[0] < 9])


def test_upsert_matches_null_key_only_inside_struct(spark, tmp_path):
    for key, expected in {
        "key": [(None, 1), (None, 2)],
        "struct(key)": [(None, 2)],
    }.items():
        tables = VersionedTables(spark, str(tmp_path / key))
        upsert(tables, "a", [(None, 1)], key=key)
        upsert(tables, "b", [(None, 2)], key=key)
        assert_rows(tables.read("t"), expected)


def test_value_filter_does_not_return_superseded_rows(tables):
    upsert(tables, "a", [(1, 5), (2, 5), (3, 5)])
    upsert(tables, "b", [(1, 6)], deletes=[2])
    assert_rows(tables.read("t").filter("value = 5"), [(3, 5)])


@pytest.mark.parametrize("max_listed", [layout.MAX_LISTED_PLACES, 3])
def test_lookup_returns_matches_regardless_of_filter_granularity(
    tables, monkeypatch, max_listed
):
    monkeypatch.setattr(layout, "MAX_LISTED_PLACES", max_listed)
    keys = [-(2**63), *range(0, 3000, 7), 2**63 - 1]
    upsert(tables, "a", [(key, 1) for key in keys])
    lookup_keys = [(key,) for key in (*keys[::3], keys[-1], 5)]
    result_df = tables.current().lookup("t", make_dataframe("key long", lookup_keys))
    assert_rows(result_df, {(key, 1) for (key,) in lookup_keys[:-1]})


def test_large_hashed_lookup_scans_keys_once_during_planning(tables, monkeypatch):
    monkeypatch.setattr(layout, "MAX_LISTED_PLACES", 3)
    df = make_dataframe(ROW_SCHEMA, [(key, 1) for key in (*range(100), None)])
    tables.apply("a", lambda update: update.append("t", df, "xxhash64(key)"))
    lookup_keys = [*range(0, 100, 2), None]
    keys_df = materialize(make_dataframe("key long", zip([*lookup_keys, 4, 500])))
    results = []
    stages = collect_stage_metrics(
        lambda: results.append(tables.current().lookup("t", keys_df))
    )
    assert sum(stage.inputRecords() for stage in stages) == keys_df.count()
    assert_rows(results[0], [(key, 1) for key in lookup_keys])


def test_point_lookup_scan_stays_bounded_as_table_grows(spark, tmp_path):
    def count_scanned_rows(size):
        tables = VersionedTables(spark, str(tmp_path / str(size)))
        df = spark.range(size).selectExpr("id AS key", "id AS value")
        tables.apply(
            "history", lambda update: update.upsert("t", df, "key", layout="key")
        )
        result_df = tables.current().lookup(
            "t", make_dataframe("key long", [(5,), (70_000,), (199_999,)])
        )
        assert re.search(r"PartitionFilters: .*_bucket", physical_plan(result_df))
        return sum(count_operator_output_rows(result_df, "Scan parquet"))

    small_scan_count = count_scanned_rows(200_000)
    large_scan_count = count_scanned_rows(2_000_000)
    assert 0 < large_scan_count <= 1.5 * small_scan_count < 0.15 * 200_000


def test_commit_log_spans_directories_and_scratch_files_are_deleted(
    tables, monkeypatch
):
    def apply_update(update):
        update.notes["runs"] = update.notes.get("runs", 0) + 1
        scratch_files.extend(
            materialize(make_dataframe(ROW_SCHEMA, [(1, 1)])).inputFiles()
        )

    monkeypatch.setattr(versioned, "RECORDS_PER_FOLDER", 2)
    scratch_files = []
    for label in "edcba":
        assert tables.apply(label, apply_update, in_order=True)
    assert not tables.apply("a", apply_update, in_order=True) and not tables.apply(
        "e", apply_update
    )
    assert (tables.labels(), tables.current().notes) == (list("edcba"), {"runs": 5})
    assert scratch_files and not any(
        Location(tables.root.spark, file).exists() for file in scratch_files
    )


def test_internal_columns_are_hidden_from_readers(tables):
    tables.apply(
        "a",
        lambda update: update.append(
            "t", make_dataframe("key long, _note long", [(1, 2)])
        ),
    )
    assert tables.read("t").columns == ["key"]
    assert_rows(tables.current().read("t"), [(1, 2)])


def test_apply_is_idempotent_per_label(tables):
    assert upsert(tables, "late/2022-06-22 03:00", [(1, 1)])
    assert upsert(tables, "next", [(1, 2)])
    assert not upsert(tables, "late/2022-06-22 03:00", [(1, 1)])
    assert tables.labels() == ["late/2022-06-22 03:00", "next"]
    assert_rows(tables.read("t"), [(1, 2)])


def test_interrupted_update_is_not_visible_and_can_be_retried(tables):
    def fail_before_commit(update):
        update.upsert("t", make_dataframe(ROW_SCHEMA, [(1, 9), (5, 9)]), "key")
        update.append("log", make_dataframe(ROW_SCHEMA, [(1, 9)]))
        raise InterruptedError

    upsert(tables, "first", [(1, 1)])
    with pytest.raises(InterruptedError):
        tables.apply("second", fail_before_commit)
    assert_rows(tables.read("t"), [(1, 1)])
    upsert(tables, "second", [(2, 2)])
    assert_rows(tables.read("t"), [(1, 1), (2, 2)])
    with pytest.raises(IncompleteTableError):
        tables.read("log")
