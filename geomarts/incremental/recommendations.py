"""Incremental updates to stored friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from geomarts.functions.grid import CELL_COLUMNS, with_cell, with_cells_in_radius
from geomarts.operators import recommendations
from geomarts.operators.channels import channel_subscriptions
from geomarts.operators.contacts import symmetrise_pairs, contact_links
from geomarts.operators.proximity import as_other, cell_size_km, join_within
from geomarts.operators.recommendations import PAIR_COLUMNS, RADIUS_KM, as_pair
from geomarts.operators.skew import dimension_join
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import TableUpdate, VersionedTables

PAIRS_TABLE = "friend_recommend"
CHANGES_TABLE = "friend_recommend_changes"
SUBSCRIPTIONS_TABLE = "subscriptions"
LINKS_TABLE = "links"
# Lookup tables: positions by user, positions by grid cell, and pairs in both directions.
POSITIONS_TABLE = "positions"
RESIDENTS_TABLE = "residents"
PARTNERS_TABLE = "partners"

_PAIR_KEY = f"struct({', '.join(PAIR_COLUMNS)})"
_USER_LAYOUT = "xxhash64(user_id)"
_CELL_LAYOUT = "shiftleft(cell_row, 32) + cell_col"


def publish_snapshot(
    tables: VersionedTables, snapshot_id: str, pairs: DataFrame, links: DataFrame
) -> DataFrame:
    """Diff a new snapshot against the stored pairs, then log and apply the changes.

    Return the snapshot's added and removed pairs. Republishing the same snapshot is a no-op.
    """
    pairs = pairs.select(*PAIR_COLUMNS, "zone_id")
    is_upsert = col("change").isin("added", "relocated")

    def apply_changes(update: TableUpdate) -> None:
        existing = update.read(PAIRS_TABLE, like=pairs)
        changes = materialize(
            recommendations.recommendation_changes(existing, pairs, links)
        )
        changelog = changes.filter(col("change") != "relocated")
        update.append(CHANGES_TABLE, changelog.withColumn("edition", lit(snapshot_id)))
        deletes = changes.filter(~is_upsert).select(*PAIR_COLUMNS)
        update.upsert(
            PAIRS_TABLE, changes.filter(is_upsert).drop("change"), _PAIR_KEY, deletes
        )

    tables.apply(snapshot_id, apply_changes)
    return (
        tables.read(CHANGES_TABLE).filter(col("edition") == snapshot_id).drop("edition")
    )


def _append_missing_rows(
    update: TableUpdate, table_name: str, df: DataFrame, layout: str
) -> DataFrame:
    """Append and return the rows not already in the table. ``df`` must be deduplicated."""
    if table_name in update.tables:
        df = materialize(df, table_name)
        existing = as_other(update.lookup(table_name, df), [])
        # Use null-safe equality, as the lookup does, so both joins share one shuffle of df.
        join_condition = [
            col(column).eqNullSafe(col(f"other_{column}")) for column in df.columns
        ]
        df = df.join(existing, join_condition, "left_anti")
    return update.append(table_name, df, layout)


def _upsert_positions(
    update: TableUpdate, changed_locations: DataFrame, radius_km: float
) -> DataFrame:
    positions = recommendations.located_users(changed_locations).drop("timezone")
    positions = with_cell(positions, "lat", "lon", cell_size_km(radius_km))
    old_cells = update.lookup(
        POSITIONS_TABLE, positions.select("user_id"), like=positions
    ).select("user_id", *CELL_COLUMNS)
    update.upsert(
        RESIDENTS_TABLE,
        positions,
        f"struct(user_id, {', '.join(CELL_COLUMNS)})",
        old_cells,
        _CELL_LAYOUT,
    )
    return update.upsert(POSITIONS_TABLE, positions, "user_id", layout=_USER_LAYOUT)


def _find_pairs_for_users(
    update: TableUpdate, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Find recommended pairs for the users in ``positions``, reading only nearby grid cells."""
    cells = with_cells_in_radius(
        positions, "lat", "lon", cell_size_km(radius_km), radius_km
    )
    neighbours = materialize(
        update.lookup(RESIDENTS_TABLE, cells.select(*CELL_COLUMNS).distinct()),
        "neighbours",
    )
    subscriptions = update.lookup(SUBSCRIPTIONS_TABLE, neighbours.select("user_id"))
    subscribers = materialize(
        dimension_join(subscriptions, neighbours.drop(*CELL_COLUMNS), ["user_id"]),
        "placed",
    )
    candidates = join_within(
        subscribers.join(positions, "user_id", "left_semi"),
        subscribers,
        radius_km,
        ["channel_id", "zone_id"],
        col("user_id") != col("other_user_id"),
    )
    candidates = materialize(
        candidates.select(*as_pair("user_id", "other_user_id"), "zone_id").distinct(),
        "met",
    )
    return candidates.join(
        update.lookup(LINKS_TABLE, candidates.select(*PAIR_COLUMNS)),
        PAIR_COLUMNS,
        "left_anti",
    )


def merge_recommendations(
    update: TableUpdate,
    flat_events: DataFrame,
    changed_locations: DataFrame,
    radius_km: float = RADIUS_KM,
) -> None:
    """Upsert and delete recommended pairs for a batch of flattened events.

    ``changed_locations`` holds the latest locations updated by this batch. Pairs are recomputed
    only for those users and users with a new subscription. ``radius_km`` must stay the same across
    runs on the same tables.
    """
    subscriptions = channel_subscriptions(flat_events).select("channel_id", "user_id")
    new_subscriptions = _append_missing_rows(
        update, SUBSCRIPTIONS_TABLE, subscriptions, _USER_LAYOUT
    )
    links = contact_links(flat_events)
    contact_pairs = links.select(*as_pair("user_a", "user_b"))
    new_links = _append_missing_rows(
        update, LINKS_TABLE, contact_pairs, f"xxhash64({', '.join(PAIR_COLUMNS)})"
    )
    updated_positions = _upsert_positions(update, changed_locations, radius_km)
    affected_users = (
        updated_positions.select("user_id")
        .union(new_subscriptions.select("user_id"))
        .distinct()
    )
    # Positions are never deleted, so a user without one has no new or existing pairs.
    positions = materialize(
        update.lookup(POSITIONS_TABLE, affected_users).select("user_id", "lat", "lon"),
        "spots",
    )

    recomputed = _find_pairs_for_users(update, positions, radius_km)
    user_pairs = update.lookup(
        PARTNERS_TABLE,
        positions.select("user_id"),
        like=symmetrise_pairs(recomputed, *PAIR_COLUMNS),
    )
    linked_pairs = update.lookup(
        PARTNERS_TABLE, new_links.toDF("user_id", "other_id"), like=user_pairs
    )
    existing = user_pairs.union(linked_pairs).select(
        *as_pair("user_id", "other_id"), "zone_id"
    )
    # Pass empty links: they only determine the removal reason, which is not stored.
    changes = recommendations.recommendation_changes(
        existing.distinct(), recomputed, links.limit(0)
    )
    changes = materialize(changes, "pair-changes")

    is_upsert = col("change").isin("added", "relocated")
    upserts = changes.filter(is_upsert).drop("change")
    deletes = changes.filter(~is_upsert).select(*PAIR_COLUMNS)
    update.upsert(PAIRS_TABLE, upserts, _PAIR_KEY, deletes)
    symmetric_changes = symmetrise_pairs(upserts, *PAIR_COLUMNS), symmetrise_pairs(
        deletes, *PAIR_COLUMNS
    )
    update.upsert(
        PARTNERS_TABLE,
        symmetric_changes[0],
        "struct(user_id, other_id)",
        symmetric_changes[1],
        _USER_LAYOUT,
    )
