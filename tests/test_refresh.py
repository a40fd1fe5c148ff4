"""Test input validation, resume and rerun behaviour of the daily refresh."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql.functions import raise_error

from geomarts.jobs import loading, marts, refresh
from geomarts.jobs.refresh import JOB_TABLES, MARTS, DailyRun, refresh_marts
from geomarts.plans.snapshot import create_scratch_lake
from geomarts.schemas import RAW_EVENT_SCHEMA, MissingFieldsError
from geomarts.sources.events import (
    append_to_date_partitions,
    read_events,
    overwrite_date_partitions,
    write_date_partitions,
)
from tests.support import (
    cities,
    data_files,
    day,
    events,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    make_subscription,
)

RUN = DailyRun(dt.datetime(2022, 6, 22, 3))
NEXT_RUN = DailyRun(dt.datetime(2022, 6, 23, 3))
ALL_JOBS = list(JOB_TABLES)


@pytest.fixture
def lake(spark):
    neighbour_events = events(
        make_message(1, 1),
        make_message(2, 2),
        make_subscription(1, 5),
        make_subscription(2, 5),
    )
    return create_scratch_lake(spark, neighbour_events, cities())


@pytest.fixture
def failing(spark, monkeypatch) -> set[str]:
    """Replace the jobs with fast stubs that fail on any table added to the returned set."""
    failing_tables = set()

    def make_stub(job):
        def build(lake, *_):
            for table in JOB_TABLES[job]:
                if table in failing_tables:
                    raise InterruptedError(table)
                lake.write(table, spark.range(1, numPartitions=1).toDF("city"))

        return build

    for job in JOB_TABLES:
        monkeypatch.setattr(marts, f"build_{job}", make_stub(job))
    return failing_tables


def test_next_run_overwrites_marts_and_preserves_schemas(lake):
    refresh_marts(lake, RUN)
    assert all(
        count
        for (count,) in collect_sorted_rows(
            refresh.build_run_report(lake, RUN), "row_count"
        )
    )
    schemas = [lake.read(name).dtypes for name in MARTS]

    write_date_partitions(events(), lake.events_path)
    refresh_marts(lake, NEXT_RUN)
    report = refresh.build_run_report(lake, NEXT_RUN)
    assert collect_sorted_rows(report) == [(name, 0, 0, 1) for name in sorted(MARTS)]
    assert [lake.read(name).dtypes for name in MARTS] == schemas


def test_invalid_input_schema_fails_before_overwriting_marts(lake, failing):
    refresh_marts(lake, RUN)
    files_before = data_files(f"{lake.root}/analytics")
    append_to_date_partitions(events(make_message(1, 3)), lake.events_path)
    overwrite_date_partitions(events(make_message(2, 2)).drop("lat"), lake.events_path)
    with pytest.raises(MissingFieldsError):
        refresh_marts(lake, NEXT_RUN)
    assert files_before and data_files(f"{lake.root}/analytics") == files_before


def test_resumed_run_skips_completed_jobs_and_is_idempotent(lake, failing):
    failing.add("geo_zones")
    with pytest.raises(InterruptedError):
        refresh_marts(lake, RUN)
    assert not data_files(lake.mart_path("friend_recommend"))
    first_job_files = data_files(lake.mart_path("user_activity"))

    failing.clear()
    assert refresh_marts(lake, RUN) == ALL_JOBS[1:]
    assert data_files(lake.mart_path("user_activity")) == first_job_files
    all_files = data_files(lake.root)
    assert refresh_marts(lake, RUN) == []
    assert data_files(lake.root) == all_files


def test_changed_arguments_or_intervening_run_reruns_all_jobs(lake, failing):
    assert refresh_marts(lake, RUN) == ALL_JOBS
    assert refresh_marts(lake, NEXT_RUN) == ALL_JOBS
    assert refresh_marts(lake, RUN) == ALL_JOBS
    assert refresh_marts(lake, dataclasses.replace(RUN, streak_days=27)) == ALL_JOBS


def test_zone_mart_respects_refresh_interval_and_stays_due_after_failure(
    lake, monkeypatch
):
    def failing_geo_zones(df):
        return df.select(raise_error("no zones").cast("int"))

    refresh.publish_marts(lake, day(1), zone_interval_days=2)
    zone_files = data_files(lake.mart_path("geo_zones"))
    monkeypatch.setattr(marts.zones, "geo_zones", failing_geo_zones)
    refresh.publish_marts(lake, day(2), zone_interval_days=2)
    assert [lake.published_for(name).day for name in MARTS] == [2, 2, 2, 2, 1, 2]
    timestamps = collect_sorted_rows(lake.read("friend_recommend"), "processed_dttm")
    assert timestamps == [(dt.datetime(2022, 5, 3, 3),)]

    with pytest.raises(Exception, match="no zones"):
        refresh.publish_marts(lake, day(3), zone_interval_days=2)
    assert data_files(lake.mart_path("geo_zones")) == zone_files
    assert lake.published_for("geo_zones") == day(1)


def test_raw_load_overwrites_event_and_quarantine_partitions_even_when_empty(
    spark, tmp_path, failing
):
    def read_rows(path, *columns):
        return collect_sorted_rows(
            read_events(spark, path).select("date", "event.message_from", *columns)
        )

    lake = create_scratch_lake(spark, cities=cities())
    history = events(
        *(
            make_message(sender, day_num)
            for day_num in (1, 2, 3)
            for sender in (1, None)
        )
    )
    loading.stage_clean_events(lake, history)
    day_one_files = data_files(f"{lake.events_path}/date={day(1)}")
    raw_rows = [make_message(2, 2, client="9.1"), make_message(3, 3, (95.0, 0.0))]
    make_dataframe(RAW_EVENT_SCHEMA, raw_rows).write.parquet(f"{tmp_path}/raw")
    for _ in range(2):
        refresh.run_daily_pipeline(lake, f"{tmp_path}/raw", RUN)
        assert read_rows(lake.events_path, "event.client") == [
            (day(1), 1, None),
            (day(2), 2, "9.1"),
        ]
        assert read_rows(lake.quarantine_path, "verdict") == [
            (day(1), None, "no_actor"),
            (day(3), 3, "bad_position"),
        ]
    assert data_files(f"{lake.events_path}/date={day(1)}") == day_one_files
    assert set(collect_sorted_rows(refresh.build_run_report(lake, RUN), "attempt")) == {
        (2,)
    }
