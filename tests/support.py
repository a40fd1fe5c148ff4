"""Test data builders and result comparison helpers."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geomarts.plans.definitions import render_definition
from geomarts.schemas import EVENT_SCHEMA

TABLES = (
    "geo_events",
    "raw_events",
    "late_events",
    "cities",
    "city_lines",
    "zone_anchors",
    "zone_borders",
    "unverified_events",
    "account_reviews",
)
CITY_SCHEMA = "city string, city_lat double, city_lon double, timezone string"
CENTRES = {"A": (-33.0, 151.0), "B": (-35.0, 138.0), "C": (-32.0, 116.0)}
ZONES = {"A": "Australia/Sydney", "B": "Australia/Adelaide", "C": "Australia/Perth"}


def day(day_number: int) -> dt.date:
    """Return the given day of May 2022. Out-of-range values roll over into other months."""
    return dt.date(2022, 4, 30) + dt.timedelta(days=day_number)


def timestamp_at(day_number: int, hour: float = 12) -> dt.datetime:
    """Return the timestamp at the given hour of ``day(day_number)``."""
    return dt.datetime.combine(day(day_number), dt.time()) + dt.timedelta(hours=hour)


def make_event(
    event_type: str | None, on: int, location=(None, None), **payload
) -> dict:
    """Build an event located at a named city's centre or at (lat, lon) coordinates."""
    lat, lon = CENTRES.get(location, location)
    return {
        "event": payload,
        "event_type": event_type,
        "lat": lat,
        "lon": lon,
        "date": day(on),
    }


def make_message(sender: int | None, on: int, location="A", **payload) -> dict:
    """Build a message event."""
    return make_event("message", on, location, message_from=sender, **payload)


def make_subscription(user_id: int | str, channel_id: int, on: int = 1) -> dict:
    """Build a subscription event."""
    return make_event(
        "subscription", on, user=str(user_id), subscription_channel=channel_id
    )


def make_dataframe(schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts using a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return SparkSession.active().createDataFrame(table, struct)


def events(*rows: dict) -> DataFrame:
    """Create a DataFrame of events."""
    return make_dataframe(EVENT_SCHEMA, rows)


def cities() -> DataFrame:
    """Create the lookup table for cities A, B and C."""
    return make_dataframe(
        CITY_SCHEMA, [(name, *CENTRES[name], ZONES[name]) for name in CENTRES]
    )


def latest(positions: dict[int, tuple[float, float]], city: str = "A") -> DataFrame:
    """Create a DataFrame of latest locations for users in a single city."""
    schema = "user_id long, act_city string, timezone string, user_lat double, user_lon double"
    return make_dataframe(
        schema,
        [
            (user_id, city, ZONES[city], *coords)
            for user_id, coords in positions.items()
        ],
    )


def haversine(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    """Return the great-circle distance in kilometres between two (lat, lon) points."""
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(point_a, point_b)
    )
    half_chord_sq = (
        sin_half_dlat**2
        + math.cos(math.radians(point_a[0]))
        * math.cos(math.radians(point_b[0]))
        * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(half_chord_sq)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    rounded_floats = [
        math.inf if math.isnan(value) else round(value, 7) for value in floats
    ]
    return exact_values, rounded_floats, repr(row)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _approx_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql_definition(export_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against an export in DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{export_dir}/{table}.parquet").create_view(table)
        return connection.sql(render_definition(name)).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_operator_output_rows(df: DataFrame, operator: str) -> list[int]:
    """Execute ``df`` and return output row counts of plan nodes whose name contains ``operator``."""

    def flatten_plan(node) -> Iterable:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = [node.children().apply(n) for n in range(node.children().size())]
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    df.collect()
    plan_nodes = flatten_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = [node for node in plan_nodes if operator in node.nodeName()]
    return [node.metrics().apply("numOutputRows").value() for node in matching_nodes]


def collect_stage_metrics(job: Callable[[], object]) -> list:
    """Run a job and return Spark's metrics for each of its stages."""
    sc = SparkSession.active().sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_and_written_rows(job: Callable[[], object]) -> tuple[int, int]:
    """Run a job and return its shuffle write and output row counts."""
    stages = collect_stage_metrics(job)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.outputRecords() for s in stages
    )


def count_input_rows(job: Callable[[], object]) -> int:
    """Run a job and return the number of rows it read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(job))


def data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``folder`` to its modification time."""
    files = Path(folder).rglob("*.parquet")
    return {str(file.relative_to(folder)): file.stat().st_mtime_ns for file in files}
