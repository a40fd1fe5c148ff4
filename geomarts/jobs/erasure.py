"""Account erasure: delete the accounts' events and null out the recipient of messages to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from geomarts.jobs.marts import load_cities
from geomarts.jobs.refresh import DailyRun, refresh_marts
from geomarts.operators.events import IDENTITY_FIELDS
from geomarts.operators.sequences import first_row
from geomarts.operators.skew import dimension_join, fits_broadcast
from geomarts.sources.events import (
    read_event_days,
    read_events,
    overwrite_date_partitions,
    recover_date_partitions,
    limit_scan_partition_size,
)
from geomarts.sources.files import Location
from geomarts.sources.lake import Lake
from geomarts.sources.scratch import materialize

ACCOUNT_CLOSURE_VERDICTS = ("bot", "fake_position")


def find_closed_accounts(reviews: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest conclusive review has a closure verdict.

    A review is conclusive if its verdict exactly matches a closure verdict or ``genuine``. Ties go
    to the larger review id.
    """
    verdict = col("verdict")
    conclusive = reviews.dropna(subset="user_id").filter(
        verdict.isin("genuine", *ACCOUNT_CLOSURE_VERDICTS)
    )
    latest = first_row(
        conclusive, ["user_id"], [desc("reviewed_at"), desc("review_id")]
    )
    return latest.filter(verdict.isin(*ACCOUNT_CLOSURE_VERDICTS)).select("user_id")


def _with_erasure_flags(events: DataFrame, names: DataFrame, fits: bool) -> DataFrame:
    """Flag events by the accounts in ``names`` as ``_removed``, others to them as ``_blanked``."""
    flagged = events
    for field in (*IDENTITY_FIELDS, "message_to"):
        keyed = flagged.withColumn("_name", col("event")[field].cast("string"))
        flags = names.withColumnRenamed("_closed", f"_{field}")
        flagged = dimension_join(keyed, flags, ["_name"], "left", fits=fits)
    removed = coalesce(*(f"_{field}" for field in IDENTITY_FIELDS), lit(False))
    blanked = ~removed & col("_message_to").isNotNull()
    return flagged.select(
        *events.columns, removed.alias("_removed"), blanked.alias("_blanked")
    )


def _erase_from_partitions(
    spark: SparkSession, base: str, names: DataFrame, fits: bool
) -> DataFrame:
    """Find the affected date partitions by scanning only the id fields, and rewrite just those.

    ``fits`` indicates whether ``names`` is small enough to broadcast.
    """
    recover_date_partitions(spark, base)
    by_date = _with_erasure_flags(read_events(spark, base), names, fits).groupBy("date")
    report = materialize(
        by_date.agg(
            count("*").alias("rows_before"),
            count_if("_removed").alias("rows_removed"),
            count_if("_blanked").alias("rows_blanked"),
        ),
        "erasure",
    )
    if affected_days := report.filter("rows_removed + rows_blanked > 0").collect():
        events = read_event_days(spark, base, (day.date for day in affected_days))
        recipient = when(~col("_blanked"), col("event.message_to"))
        remaining = _with_erasure_flags(events, names, fits).filter(~col("_removed"))
        remaining = remaining.withColumn(
            "event", col("event").withField("message_to", recipient)
        )
        empty_dates = [
            day.date for day in affected_days if day.rows_removed == day.rows_before
        ]
        # Broadcast joins keep the rows clustered by date as they were read, so need no rebalance.
        with limit_scan_partition_size(spark):
            overwrite_date_partitions(
                remaining.select(*events.columns), base, empty_dates, rebalance=not fits
            )
    return report


def erase_accounts(
    lake: Lake, accounts: DataFrame, run: DailyRun | None = None
) -> DataFrame:
    """Erase each ``user_id`` from the events and the quarantine, and rebuild the six tables.

    String ids match only in their exact decimal form. Returns ``rows_before``, ``rows_removed``
    and ``rows_blanked`` for each ``date`` of the events. An interrupted erasure is safe to rerun.
    It doesn't cover the tables of incremental jobs, which must be rebuilt from scratch, or the
    hidden directories that a killed write may have left.
    """
    load_cities(lake)
    account_ids = (
        accounts.select(col("user_id").cast("string").alias("_name"))
        .dropna()
        .distinct()
    )
    account_ids = materialize(account_ids, "accounts").withColumn("_closed", lit(True))
    can_broadcast = fits_broadcast(account_ids)
    report = _erase_from_partitions(
        lake.spark, lake.events_path, account_ids, can_broadcast
    )
    if Location(lake.spark, lake.quarantine_path).exists():
        _erase_from_partitions(
            lake.spark, lake.quarantine_path, account_ids, can_broadcast
        )
    refresh_marts(lake, run, resume=False)
    return report
