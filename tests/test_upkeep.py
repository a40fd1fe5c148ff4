"""Compaction and erasure modify only the targeted data, even when interrupted."""

import math
from pathlib import Path

import pytest

from geomarts.jobs import compaction, erasure
from geomarts.operators import skew
from geomarts.plans import loading
from geomarts.plans.snapshot import read_table, create_scratch_lake
from geomarts.sources.events import (
    append_to_date_partitions,
    read_events,
    write_date_partitions,
)
from tests.support import (
    assert_rows,
    timestamp_at,
    cities,
    data_files,
    day,
    make_event,
    events,
    make_dataframe,
    make_message,
    count_shuffled_and_written_rows,
    collect_sorted_rows,
    count_input_rows,
)


def test_compaction_rewrites_fragmented_partitions_within_file_limits(spark, tmp_path):
    base_path = str(tmp_path)
    for batch_id in range(6):
        rows = [
            make_message(n * 7919 + batch_id, day_num, tags=["x"])
            for n in range(500)
            for day_num in (1, 3)
        ]
        append_to_date_partitions(
            events(*rows, *[make_message(None, 1)] * 3), base_path
        )
    append_to_date_partitions(events(make_message(1, 2)), base_path)
    rows_before = collect_sorted_rows(read_events(spark, base_path))
    files_before = data_files(base_path)
    partition_bytes = collect_sorted_rows(
        compaction.get_partition_file_stats(spark, base_path), "date", "bytes"
    )[0][1]
    target_bytes = math.ceil(partition_bytes / 2)

    assert compaction.compact_partitions(
        spark, base_path, target_bytes, end=day(2)
    ) == [day(1)]
    compacted_files = list((tmp_path / f"date={day(1)}").glob("*.parquet"))
    assert len(compacted_files) == 2 and all(
        file.stat().st_size <= 2 * target_bytes for file in compacted_files
    )
    assert len(files_before.items() & data_files(base_path).items()) == 7
    assert collect_sorted_rows(read_events(spark, base_path)) == rows_before


def test_compaction_recovers_partition_after_interrupted_overwrite(spark, tmp_path):
    # Simulate a crash after the old partition is deleted but before its replacement is moved in.
    write_date_partitions(events(make_message(1, 1), make_message(3, 3)), str(tmp_path))
    write_date_partitions(
        events(make_message(2, 2), make_message(3, 3)),
        str(tmp_path / ".spark-staging-stopped"),
    )
    assert compaction.compact_partitions(spark, str(tmp_path)) == []
    assert_rows(
        read_events(spark, str(tmp_path)).select("event.message_from"), zip([1, 2, 3])
    )


def test_compact_lake_preserves_rows_in_one_file_per_partition(spark, export):
    stored_df, late_df = (
        read_table(spark, export, name) for name in ("geo_events", "late_events")
    )
    arrivals_df = stored_df.selectExpr("date", "'first'").union(
        late_df.selectExpr("date", "string(date(received_at))")
    )
    expected = arrivals_df.toDF("date", "arrival").toPandas().groupby("date").arrival
    report = loading.compact_lake(spark, export).toPandas().set_index("date")
    assert dict(report.row_count) == dict(expected.size())
    assert dict(report.deliveries) == dict(expected.nunique())
    assert (report.files_before >= report.deliveries).all() and (
        report.files_after == 1
    ).all()


def test_find_closed_accounts_uses_latest_conclusive_review():
    reviews = [
        (1, 1, "bot", timestamp_at(2)),
        (2, 1, "genuine", timestamp_at(1)),
        (3, 1, "unclear", timestamp_at(3)),
    ]
    reviews += [
        (4, 2, "fake_position", timestamp_at(1)),
        (5, 2, "genuine", timestamp_at(1)),
        (6, 3, "Bot", timestamp_at(1)),
    ]
    schema = "review_id long, user_id long, verdict string, reviewed_at timestamp_ntz"
    reviews_df = make_dataframe(schema, reviews)
    assert_rows(erasure.find_closed_accounts(reviews_df), [(1,)])


def test_erasure_deletes_or_nulls_exact_id_matches_and_skips_unaffected_partitions(
    spark,
):
    null_payload_row = {**make_event(None, 2), "event": None}
    retained_rows = [
        make_message(1, 1),
        make_event("reaction", 2, reaction_from="012"),
        null_payload_row,
    ]
    deleted_rows = [
        make_message(12, 2, user="1"),
        make_event("invite", 2, subscription_user="12"),
        make_message(12, 3),
    ]
    lake = create_scratch_lake(
        spark,
        events(*retained_rows, *deleted_rows, *[make_message(2, 2, message_to=12)] * 2),
        cities(),
    )
    write_date_partitions(
        events(make_message(12, 1), make_message(5, 1)), lake.quarantine_path
    )
    first_day_files = data_files(Path(lake.events_path) / f"date={day(1)}")

    report = erasure.erase_accounts(
        lake, make_dataframe("user_id long", [(12,), (12,), (None,)])
    )
    assert_rows(report, [(day(1), 1, 0, 0), (day(2), 6, 2, 2), (day(3), 1, 1, 0)])
    expected_df = events(*retained_rows, *[make_message(2, 2)] * 2)
    assert_rows(read_events(spark, lake.events_path), collect_sorted_rows(expected_df))
    assert data_files(Path(lake.events_path) / f"date={day(1)}") == first_day_files
    assert read_events(spark, lake.quarantine_path).count() == 1
    assert collect_sorted_rows(lake.read("user_activity"), "user_id") == [(1,), (2,)]


def test_erasure_rewrites_partitions_without_shuffling_events(spark, monkeypatch):
    monkeypatch.setattr(erasure, "refresh_marts", lambda *_, **__: None)
    retained_rows = [
        make_message(sender, day_num)
        for sender in range(100, 600)
        for day_num in (1, 2)
    ]
    lake = create_scratch_lake(
        spark,
        events(*retained_rows, make_message(12, 1), make_message(12, 2)),
        cities(),
    )
    shuffled_count, _ = count_shuffled_and_written_rows(
        lambda: erasure.erase_accounts(lake, make_dataframe("user_id long", [(12,)]))
    )
    assert 0 < shuffled_count < 100
    assert_rows(
        read_events(spark, lake.events_path),
        collect_sorted_rows(events(*retained_rows)),
    )
    assert len(data_files(lake.events_path)) == 2


def test_erasure_scans_accounts_once_for_sizing_and_once_per_pass(spark, monkeypatch):
    monkeypatch.setattr(erasure, "refresh_marts", lambda *_, **__: None)
    lake = create_scratch_lake(
        spark, events(make_message(12, 1), make_message(5000, 1)), cities()
    )
    accounts_df = make_dataframe("user_id long", zip(range(1000)))
    assert (
        3000
        <= count_input_rows(lambda: erasure.erase_accounts(lake, accounts_df))
        < 3100
    )
    assert_rows(
        read_events(spark, lake.events_path),
        collect_sorted_rows(events(make_message(5000, 1))),
    )


@pytest.mark.parametrize("max_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_erasure_preserves_nulls_and_duplicates_with_or_without_broadcast(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(erasure, "refresh_marts", lambda *_, **__: None)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
    retained_rows = [
        make_message(None, 1),
        make_event("reaction", 1, user=""),
        {**make_event(None, 1), "event": None},
    ] * 2
    affected_rows = [
        make_message(12, 1, message_to=12),
        make_message(1, 1, message_to=12),
    ] * 2
    lake = create_scratch_lake(spark, events(*retained_rows, *affected_rows), cities())
    assert_rows(
        erasure.erase_accounts(lake, make_dataframe("user_id long", [])),
        [(day(1), 10, 0, 0)],
    )
    accounts_df = make_dataframe("user_id long", [(12,), (12,), (None,)])
    assert_rows(erasure.erase_accounts(lake, accounts_df), [(day(1), 10, 2, 2)])
    expected_df = events(*retained_rows, *[make_message(1, 1)] * 2)
    assert_rows(read_events(spark, lake.events_path), collect_sorted_rows(expected_df))
