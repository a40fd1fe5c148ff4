"""Input and data mart locations in the data lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.files import Location
from geomarts.sources.marts import read_mart, write_mart


@dataclass(frozen=True)
class Lake:
    """A root folder with ``events/``, ``cities/`` and one folder per mart under ``analytics/``.

    ``paths`` overrides individual input or mart paths, e.g. ``{"events": "s3a://raw/events"}``.
    ``run_day``, if given, is recorded with every mart that is written.
    """

    spark: SparkSession
    root: str
    paths: Mapping[str, str] = field(default_factory=dict)
    run_day: dt.date | None = None

    @property
    def events_path(self) -> str:
        """Path to the staged events, partitioned by date."""
        return self.paths.get("events", f"{self.root}/events")

    @property
    def quarantine_path(self) -> str:
        """Path to the rows rejected from the staging layer, partitioned by date."""
        return self.paths.get("quarantine", f"{self.root}/quarantine")

    @property
    def cities_path(self) -> str:
        """Path to the city reference data: a CSV file or a folder of CSV files."""
        return self.paths.get("cities", f"{self.root}/cities")

    def mart_path(self, name: str) -> str:
        """Return the path to a mart."""
        return self.paths.get(name, f"{self.root}/analytics/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a fully written mart."""
        return read_mart(self.spark, self.mart_path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart and return a DataFrame backed by the written files."""
        written_df = write_mart(df, self.mart_path(name))
        if self.run_day:
            self._day_note(name).create_json(str(self.run_day))
        return written_df

    def published_for(self, name: str) -> dt.date | None:
        """Return the run date of a mart's last write, or None if the mart or date is missing."""
        marker = self._day_note(name)
        return dt.date.fromisoformat(marker.read_json()) if marker.exists() else None

    def _day_note(self, name: str) -> Location:
        return Location(self.spark, self.mart_path(name)) / "_run_day.json"
