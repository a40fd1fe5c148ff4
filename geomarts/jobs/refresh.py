"""The daily run, which builds all six tables in dependency order and can resume if interrupted.

Under ``<root>/_runs/<run_id>/``, each attempt writes a marker file, and each job writes a
completion record once all its tables are stored. The run id is the ``as_of`` timestamp, and a
retry with the same one skips the completed jobs.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from geomarts.functions.clock import utc_instant
from geomarts.jobs import loading, marts
from geomarts.operators.homes import HOME_STREAK_DAYS
from geomarts.sources.events import read_raw_events
from geomarts.sources.files import Location
from geomarts.sources.lake import Lake
from geomarts.sources.marts import get_completion_time

log = logging.getLogger(__name__)

JOB_TABLES = {
    "user_activity": ("events_closest_city", "user_last_city", "user_activity"),
    "geo_zones": ("events_geo_full", "geo_zones"),
    "friend_recommend": ("friend_recommend",),
}
MARTS = tuple(table for tables in JOB_TABLES.values() for table in tables)
ZONE_INTERVAL_DAYS = 7
# Each day is processed at this UTC time on the following morning.
RUN_TIME = dt.time(3)
_CITY_COLUMNS = ("city", "act_city", "zone_id")


@dataclass(frozen=True)
class DailyRun:
    """Run parameters. ``as_of`` identifies the run and timestamps its recommendations."""

    as_of: dt.datetime = field(default_factory=utc_instant)
    streak_days: int = HOME_STREAK_DAYS
    start: dt.date | None = None
    end: dt.date | None = None


class RunLog:
    """Persistent log of one run's attempts and completed jobs."""

    def __init__(self, lake: Lake, run: DailyRun):
        self.lake = lake
        self.arguments = [run.streak_days, str(run.start), str(run.end)]
        run_id = f"{utc_instant(run.as_of):%Y%m%dT%H%M%S.%f}"
        self.folder = Location(lake.spark, lake.root) / "_runs" / run_id

    def begin_attempt(self) -> int:
        """Record a new attempt and return its 1-based number."""
        attempt = 1 + sum(name.startswith("attempt-") for name in self.folder.names())
        (self.folder / f"attempt-{attempt}.json").create_json(
            {"started": str(utc_instant())}
        )
        return attempt

    def _outcome(self, job: str) -> dict:
        lake = self.lake
        completion_times = {
            name: get_completion_time(lake.spark, lake.mart_path(name))
            for name in JOB_TABLES[job]
        }
        return {"arguments": self.arguments, "written": completion_times}

    def record(self, job: str, attempt: int) -> None:
        """Record that a job has written all its tables."""
        record = {"attempt": attempt, "outcome": self._outcome(job)}
        (self.folder / f"{job}-{attempt}.json").create_json(record)

    def finished_by(self, job: str) -> int | None:
        """Return the attempt that completed a job, or None if the job is pending.

        A record is valid only until the job's tables are rewritten, so a run that is resumed
        after another has overwritten them starts over instead of mixing the two outputs.
        """
        outcome = self._outcome(job)
        file_names = [
            name for name in self.folder.names() if name.startswith(f"{job}-")
        ]
        records = [(self.folder / name).read_json() for name in file_names]
        return max(
            (r["attempt"] for r in records if r["outcome"] == outcome), default=None
        )


def refresh_marts(
    lake: Lake, run: DailyRun | None = None, *, resume: bool = True
) -> list[str]:
    """Refresh all six tables for a run, and return the jobs that this attempt ran.

    Inputs are validated before anything is overwritten. If a job fails, later jobs don't start.
    With ``resume=False`` no job is skipped; use it when the events have just changed.
    """
    run = run or DailyRun()
    run_log = RunLog(lake, run)
    pending = list(JOB_TABLES)
    while resume and pending and run_log.finished_by(pending[0]):
        log.info("skipping %s, which an earlier attempt finished", pending.pop(0))
    if not pending:
        return []

    events = marts.load_events(lake, run.start, run.end)
    cities = marts.load_cities(lake)
    jobs = {
        "user_activity": lambda: marts.build_user_activity(
            lake, events, cities, run.streak_days
        ),
        "geo_zones": lambda: marts.build_geo_zones(lake, events),
        "friend_recommend": lambda: marts.build_friend_recommend(lake, run.as_of),
    }
    attempt = run_log.begin_attempt()
    for job in pending:
        log.info("attempt %d runs %s", attempt, job)
        jobs[job]()
        run_log.record(job, attempt)
    return pending


def run_daily_pipeline(lake: Lake, raw_path: str, run: DailyRun | None = None) -> None:
    """Run the daily pipeline end to end: load and clean the raw events, then rebuild the marts.

    Every raw partition and the city directory are validated first. Quarantined rows are excluded
    from all marts.
    """
    raw_events = read_raw_events(lake.spark, raw_path)
    marts.load_cities(lake)
    loading.stage_clean_events(lake, raw_events)
    refresh_marts(lake, run, resume=False)


def publish_marts(
    lake: Lake,
    day: dt.date,
    zone_interval_days: int = ZONE_INTERVAL_DAYS,
    streak_days: int = HOME_STREAK_DAYS,
) -> None:
    """Publish the tables for all events up to ``day``, but the zone mart only when it is due.

    It is due unless its recorded run date is fewer than ``zone_interval_days`` before ``day``.
    """
    lake = replace(lake, run_day=day)
    events = marts.load_events(lake, end=day)
    cities = marts.load_cities(lake)
    marts.build_user_activity(lake, events, cities, streak_days)
    zones_as_of = lake.published_for("geo_zones")
    if zones_as_of is None or (day - zones_as_of).days >= zone_interval_days:
        marts.build_geo_zones(lake, events)
    else:
        marts.write_zoned_events(lake, events)
    marts.build_friend_recommend(
        lake, dt.datetime.combine(day + dt.timedelta(days=1), RUN_TIME)
    )


def summarise_table(lake: Lake, name: str) -> DataFrame:
    """Return one row with a stored table's name, row count and distinct city count."""
    table = lake.read(name)
    city_column = next(column for column in _CITY_COLUMNS if column in table.columns)
    return table.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(city_column).alias("city_count"),
    )


def build_run_report(lake: Lake, run: DailyRun) -> DataFrame:
    """Return each stored table's row count, city count and the run attempt that wrote it."""
    run_log, summaries = RunLog(lake, run), []
    for job, tables in JOB_TABLES.items():
        attempt = lit(run_log.finished_by(job)).cast("int")
        summaries += [
            summarise_table(lake, name).withColumn("attempt", attempt)
            for name in tables
        ]
    return functools.reduce(DataFrame.unionByName, summaries)
