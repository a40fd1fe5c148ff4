"""Shared streaming runtime: the file source and exactly-once table updates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from geomarts.schemas import CORE_EVENT_SCHEMA
from geomarts.sources.files import Location
from geomarts.sources.versioned import TableUpdate, VersionedTables

BatchHandler = Callable[[TableUpdate, DataFrame], object]


@dataclass(frozen=True)
class Stream:
    """Source, sink and trigger settings for a streaming job.

    Parquet files must appear under ``inbox`` atomically, e.g. by a rename. ``root`` holds the job's
    tables and checkpoint, which must be kept together. Without a trigger ``interval``, such as
    ``"5 minutes"``, the job processes the available files and then stops.
    """

    spark: SparkSession
    inbox: str
    root: str
    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def tables(self) -> VersionedTables:
        """The job's versioned tables."""
        return VersionedTables(self.spark, self.root)

    def events(self, schema: StructType | str = CORE_EVENT_SCHEMA) -> DataFrame:
        """Return the stream of incoming events. Only the fields in ``schema`` are read."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox)

    def query_id(self) -> str:
        """Return the query ID that Spark assigned on first start and saved in the checkpoint."""
        return (
            Location(self.spark, self.root) / "_checkpoint" / "metadata"
        ).read_json()["id"]

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this job's checkpoint and trigger."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.root}/_checkpoint"
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger_options
        )

    def start(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that commits each micro-batch exactly once, even if Spark retries it."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if not self.tables.apply(
                label, lambda update: handler(update, batch), in_order=True
            ):
                # Force evaluation: Spark only commits a batch's state if the batch is computed.
                batch.write.format("noop").save(mode="append")

        return self.writer(df).outputMode(mode).foreachBatch(process_batch).start()
