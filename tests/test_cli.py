"""End-to-end CLI tests covering data lake ingestion, mart builds and maintenance."""

import pytest

from geomarts.cli import main
from geomarts.schemas import RAW_EVENT_SCHEMA
from tests.support import (
    timestamp_at,
    events,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    make_subscription,
)

BORDER_SCHEMA = (
    "area_id long, timezone string, ring array<struct<lat: double, lon: double>>"
)


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    """Return the root of a data lake populated by the ingestion commands."""
    root = tmp_path_factory.mktemp("lake")
    raw_events = [
        make_message(1, 1),
        make_message(1, 2),
        make_subscription(1, 5),
        make_subscription(2, 5),
    ]
    make_dataframe(RAW_EVENT_SCHEMA, raw_events).write.parquet(f"{root}/raw")
    events(make_message(2, 2, message_ts=timestamp_at(2))).write.parquet(f"{root}/late")
    (root / "raw.csv").write_text("city;lat;lng\nA;-33,0;151,0\n")
    ring = [(-40, 140), (-40, 160), (-20, 150), (-40, 140)]
    make_dataframe(BORDER_SCHEMA, [(1, "Australia/Sydney", ring)]).write.parquet(
        f"{root}/borders"
    )

    run(f"build-cities --root {root} --raw {root}/raw.csv --borders {root}/borders")
    run(f"stage-events --root {root} --raw {root}/raw")
    run(f"merge-late --root {root} --delivery {root}/late")
    return str(root)


def run(command: str) -> None:
    main(command.split())


def test_mart_jobs_run_in_sequence(spark, root):
    run(
        f"user-activity --root {root} --streak-days 2 --events {root}/events --output {root}/users"
    )
    run(f"geo-zones --root {root} --start 2022-05-01 --end 2022-05-31")
    run(f"friend-recommend --root {root} --as-of 2022-05-03T02:00")
    users_df = spark.read.parquet(f"{root}/users")
    assert collect_sorted_rows(users_df, "user_id", "home_city") == [
        (1, "A"),
        (2, None),
    ]
    recommendations_df = spark.read.parquet(f"{root}/analytics/friend_recommend")
    assert collect_sorted_rows(recommendations_df) == [
        ("1", "2", "A", timestamp_at(3, 12), timestamp_at(3, 2))
    ]


def test_streaming_table_can_be_exported(spark, root):
    run(
        f"stream message-sessions --root {root} --inbox {root}/late --tables {root}/sessions"
    )
    run(
        f"export-table --tables {root}/sessions --table message_sessions --to {root}/copy"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{root}/copy")) == [
        (2, timestamp_at(2), timestamp_at(2), 1)
    ]


def test_refresh_zones_merges_new_days_and_late_events(spark, root):
    events(make_message(3, 1)).write.parquet(f"{root}/later")
    run(
        f"refresh-zones --root {root} --tables {root}/zones --end 2022-05-01 --late {root}/later"
    )
    run(f"export-table --tables {root}/zones --table geo_zones --to {root}/weeks")
    weekly_rows = collect_sorted_rows(spark.read.parquet(f"{root}/weeks"))
    assert weekly_rows == collect_sorted_rows(
        spark.read.parquet(f"{root}/analytics/geo_zones")
    )
    assert weekly_rows == [
        ("A", 2022, 5, 17, 2, 0, 1, 2, 2, 0, 1, 2),
        (None, 2022, 5, 17, 0, 0, 1, 1, 0, 0, 1, 1),
    ]


def test_publish_marts_includes_weekly_zone_mart(spark, root, tmp_path):
    lake_args = f"--root {tmp_path} --events {root}/events --cities {root}/cities"
    run(f"compact-lake {lake_args}")
    run(f"publish-marts {lake_args} --day 2022-05-02 --zone-days 7")
    published_df = spark.read.parquet(f"{tmp_path}/analytics/geo_zones")
    assert collect_sorted_rows(published_df, "week", "week_message") == [
        (17, 1),
        (18, 2),
    ]


def test_plan_runs_by_name(spark, samples, tmp_path):
    run(f"plan channel_subscriptions --data {samples}/sf0.001 --output {tmp_path}")
    assert spark.read.parquet(str(tmp_path)).columns == [
        "channel_id",
        "user_id",
        "first_date",
    ]


def test_unknown_plan_is_usage_error():
    with pytest.raises(SystemExit):
        run("plan nothing --data nowhere")
