"""Tests for streaming crash recovery and out-of-order batches."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from geomarts.incremental.messages import LAST_CITY_TABLE, CLOSEST_CITY_TABLE
from geomarts.incremental.recommendations import PAIRS_TABLE
from geomarts.jobs.loading import merge_late_events
from geomarts.schemas import EVENT_SCHEMA, LATE_EVENT_SCHEMA, RAW_EVENT_SCHEMA
from geomarts.sources import layout
from geomarts.sources.events import (
    append_to_date_partitions,
    read_events,
    write_date_partitions,
)
from geomarts.sources.files import Location
from geomarts.streaming import conversations, intake, marts
from geomarts.streaming.runtime import Stream
from tests.support import (
    assert_rows,
    timestamp_at,
    cities,
    day,
    events,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    make_subscription,
)


@pytest.fixture
def stream(spark, tmp_path):
    return Stream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), files_per_batch=1
    )


@pytest.fixture
def deliver(stream):
    """Return a function that writes rows to the stream's input directory as a single file."""
    batch_ids = itertools.count()

    def write_batch(*rows, schema=EVENT_SCHEMA):
        make_dataframe(schema, rows).coalesce(1).write.parquet(
            f"{stream.inbox}/{next(batch_ids)}"
        )

    return write_batch


def delete_checkpoint_commit(stream, batch_id):
    """Delete a batch's commit files to simulate a crash between writing output and committing."""
    for file in (Path(stream.root) / "_checkpoint" / "commits").glob(f"*{batch_id}*"):
        file.unlink()


def test_staging_writes_exactly_once_across_crashes(
    spark, stream, deliver, tmp_path, monkeypatch
):
    def fail_on_second_partition(file, target):
        if f"date={day(2)}" in target.path:
            raise InterruptedError
        original_move_to(file, target)

    lake_path = str(tmp_path / "events")
    row = make_message(1, 1, message_ts="2022-05-01 12:00:00")
    deliver(row, row, make_message(4, 2), schema=RAW_EVENT_SCHEMA)
    original_move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        intake.start_staging(stream, lake_path).awaitTermination()
    intake.start_staging(stream, lake_path).awaitTermination()
    delete_checkpoint_commit(stream, 0)
    deliver(make_message(2, 1), make_message(3, 2), schema=RAW_EVENT_SCHEMA)
    intake.start_staging(stream, lake_path).awaitTermination()
    stored_df = read_events(spark, lake_path).select(
        "event.message_from", "event.message_ts"
    )
    assert_rows(
        stored_df,
        [(1, timestamp_at(1)), (1, timestamp_at(1)), (2, None), (3, None), (4, None)],
    )


def test_streaming_and_batch_jobs_can_write_to_same_lake(
    spark, stream, deliver, tmp_path
):
    lake_path = str(tmp_path / "events")
    write_date_partitions(events(make_message(1, 1), make_message(2, 2)), lake_path)
    deliver(make_message(3, 2), schema=RAW_EVENT_SCHEMA)
    intake.start_staging(stream, lake_path).awaitTermination()
    for _ in range(2):
        merge_late_events(events(make_message(4, 2)), lake_path)
    assert_rows(
        spark.read.parquet(lake_path).select("event.message_from"), zip(range(1, 5))
    )


def test_writers_reject_path_with_file_sink_metadata(stream, tmp_path):
    (tmp_path / "events" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        intake.start_staging(stream, str(tmp_path / "events"))
    with pytest.raises(FileExistsError):
        append_to_date_partitions(events(make_message(1, 1)), str(tmp_path / "events"))


def test_batch_is_applied_once_despite_crash_before_or_after_table_commit(
    stream, deliver, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    deliver(make_message(1, 1), make_message(1, 1, (-33.1, 151.0), message_id=7))
    marts.start_closest_city(stream, cities()).awaitTermination()
    deliver(make_message(2, 2), make_message(3, 3, "B", message_id=7))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_json", simulate_crash)
        marts.start_closest_city(stream, cities()).awaitTermination()
    marts.start_closest_city(stream, cities()).awaitTermination()
    delete_checkpoint_commit(stream, 1)
    marts.start_closest_city(stream, cities()).awaitTermination()
    stored_df = stream.tables.read(CLOSEST_CITY_TABLE).select("user_id", "message_id")
    assert_rows(stored_df, [(1, None), (2, None), (3, 7)])


def test_last_city_ignores_older_message_after_batch_replay(stream, deliver):
    deliver(make_message(1, 5, "B", message_ts=timestamp_at(5)))
    marts.start_user_last_city(stream, cities()).awaitTermination()
    delete_checkpoint_commit(stream, 0)
    deliver(make_message(1, 4, "A"), make_message(2, 1, "C"))
    marts.start_user_last_city(stream, cities()).awaitTermination()
    stored_df = stream.tables.read(LAST_CITY_TABLE).select(
        "user_id", "act_city", "local_time"
    )
    assert_rows(stored_df, [(1, "B", timestamp_at(5, 21.5)), (2, "C", None)])


def test_late_event_merges_streaks_and_sets_home_city(stream, deliver):
    deliver(*(make_message(1, day_num) for day_num in (1, 2, 4)))
    marts.start_home_city(stream, cities(), streak_days=3).awaitTermination()
    assert stream.tables.read(marts.HOMES).isEmpty()
    deliver(make_message(1, 3), make_message(1, 1))
    marts.start_home_city(stream, cities(), streak_days=3).awaitTermination()
    assert_rows(stream.tables.read(marts.HOMES), [(1, "A", day(4), 4)])


def test_recommendations_are_retracted_when_users_move_or_message_each_other(
    stream, deliver
):
    deliver(
        *(make_message(u, 1) for u in (1, 2, 3, 4)),
        *(make_subscription(u, 5) for u in (1, 2, 3)),
    )
    marts.start_friend_recommend(stream, cities()).awaitTermination()
    assert_rows(
        stream.tables.read(PAIRS_TABLE),
        [("1", "2", "A"), ("1", "3", "A"), ("2", "3", "A")],
    )
    deliver(
        make_message(3, 2, "B"),
        make_message(2, 0, (None, None), message_to=1),
        make_subscription(4, 5),
    )
    marts.start_friend_recommend(stream, cities()).awaitTermination()
    assert_rows(stream.tables.read(PAIRS_TABLE), [("1", "4", "A"), ("2", "4", "A")])


@pytest.mark.parametrize("max_listed_days", [layout.MAX_LISTED_PLACES, 1])
def test_windows_stay_open_after_future_timestamp_and_count_distinct_senders(
    stream, deliver, monkeypatch, max_listed_days
):
    monkeypatch.setattr(layout, "MAX_LISTED_PLACES", max_listed_days)
    deliver(
        make_message(1, 1, message_ts=timestamp_at(1, 6)),
        make_message(2, 1, message_ts=timestamp_at(400, 6)),
    )
    deliver(
        make_message(1, 1, message_ts=timestamp_at(1, 7)),
        make_message(3, 1, message_ts=timestamp_at(1, 11)),
    )
    conversations.start_city_windows(stream, cities()).awaitTermination()
    counts = {1: (3, 2), 400: (1, 1)}
    assert_rows(
        stream.tables.read(conversations.WINDOWS),
        [
            ("A", timestamp_at(day_num, hour), *counts[day_num])
            for day_num in counts
            for hour in (-12, -6, 0, 6)
        ],
    )


def test_reply_after_midnight_matches_previous_day_message(stream, deliver):
    deliver(make_message(1, 1, message_to=2, message_ts=timestamp_at(1, 23.5)))
    deliver(make_message(2, 2, message_to=1, message_ts=timestamp_at(2, 0.5)))
    conversations.start_message_replies(stream).awaitTermination()
    assert_rows(
        stream.tables.read(conversations.REPLIES),
        [
            (1, 2, timestamp_at(1, 23.5), timestamp_at(2, 0.5)),
            (2, 1, timestamp_at(2, 0.5), None),
        ],
    )


def test_late_message_merges_sessions_at_exact_gap_boundary(stream, deliver):
    deliver(
        *(
            make_message(1, 1, message_ts=timestamp_at(1, hour))
            for hour in (1, 2, 2.25, 5)
        )
    )
    deliver(
        *(
            make_message(1, 9, message_ts=timestamp_at(1, hour))
            for hour in (0.75, 1.5, 5.51)
        )
    )
    conversations.start_message_sessions(stream).awaitTermination()
    assert stream.tables.labels() == ["batch-0", "batch-1"]
    assert_rows(
        stream.tables.read(conversations.SESSIONS),
        [
            (1, timestamp_at(1, start), timestamp_at(1, end), n)
            for start, end, n in [(0.75, 2.25, 5), (5, 5, 1), (5.51, 5.51, 1)]
        ],
    )


def test_replies_are_matched_regardless_of_arrival_order(stream, deliver):
    def make_dm(sender, recipient, hour):
        return make_message(
            sender, 1, message_to=recipient, message_ts=timestamp_at(1, hour)
        )

    deliver(make_dm(2, 1, 2.5), make_dm(1, 2, 1.75), make_dm(1, 2, 1.25))
    deliver(
        make_dm(1, 2, 1.5), make_dm(2, 1, 1.75), make_dm(2, 1, 2.5), make_dm(1, 2, 0.5)
    )
    conversations.start_message_replies(stream).awaitTermination()
    replies = [
        (1, 2, 0.5, None),
        (1, 2, 1.25, 1.75),
        (1, 2, 1.5, 1.75),
        (1, 2, 1.75, 2.5),
    ]
    replies += [(2, 1, 1.75, None), (2, 1, 2.5, None)]
    assert_rows(
        stream.tables.read(conversations.REPLIES),
        [
            (sender, recipient, timestamp_at(1, hour), reply and timestamp_at(1, reply))
            for sender, recipient, hour, reply in replies
        ],
    )


def test_late_event_deduplication_state_expires_after_allowed_lateness(stream, deliver):
    def with_received_at(day_num, row):
        return {**row, "received_at": timestamp_at(day_num)}

    older = make_message(1, 1)
    newer = make_message(2, 5)
    deliver(
        with_received_at(8, older),
        with_received_at(8, older),
        with_received_at(8, newer),
        schema=LATE_EVENT_SCHEMA,
    )
    intake.start_late_intake(stream).awaitTermination()
    deliver(
        with_received_at(9, older),
        with_received_at(9, older),
        with_received_at(12, newer),
        schema=LATE_EVENT_SCHEMA,
    )
    intake.start_late_intake(stream).awaitTermination()
    assert_rows(
        intake.late_intake_report(stream.tables), [(day(1), 1, 1, 2), (day(5), 1, 1, 0)]
    )
    assert collect_sorted_rows(
        stream.tables.read(intake.ACTIVE_FINGERPRINTS), "date"
    ) == [(day(5),)]
