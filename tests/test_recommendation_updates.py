"""Test that incremental recommendation merges limit input scans and handle edge-case rows."""

import pytest

from geomarts.incremental.recommendations import (
    LINKS_TABLE,
    PAIRS_TABLE,
    SUBSCRIPTIONS_TABLE,
    merge_recommendations,
)
from geomarts.operators.events import flatten_events, with_actor
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import VersionedTables
from tests.support import (
    CENTRES,
    assert_rows,
    events,
    latest,
    make_message,
    count_input_rows,
    make_subscription,
)


def apply_batch(tables, label, rows, placed=()) -> int:
    """Merge events and new positions for the `placed` users; return the number of rows read."""
    actor_events = with_actor(flatten_events(materialize(events(*rows))))
    position_updates = latest(dict.fromkeys(placed, CENTRES["A"]))

    def merge_batch(update):
        merge_recommendations(update, actor_events, position_updates)

    return count_input_rows(lambda: tables.apply(label, merge_batch))


@pytest.fixture
def tables(spark, tmp_path):
    """Return tables seeded with three co-located users subscribed to the same channel."""
    versioned_tables = VersionedTables(spark, str(tmp_path))
    apply_batch(
        versioned_tables,
        "first",
        [make_subscription(user, 5) for user in (1, 2, 3)] * 2,
        placed=(1, 2, 3),
    )
    return versioned_tables


def test_batch_is_scanned_once_for_subscriptions_and_once_for_links(tables):
    rows = [make_message(1, 2, message_to=2), make_subscription(3, 6)] * 1000
    assert 2 * len(rows) <= apply_batch(tables, "second", rows) < 2.5 * len(rows)
    assert_rows(tables.read(PAIRS_TABLE), [("1", "3", "A"), ("2", "3", "A")])


def test_duplicates_nulls_and_users_without_positions_add_no_pairs(tables):
    edge_cases = [
        make_message(None, 2, message_to=1),
        make_message(1, 2),
        make_message(2, 2, message_to=2),
    ]
    edge_cases += [
        make_subscription(1, None),
        make_subscription(1, 5),
        make_subscription("01", 5),
    ]
    apply_batch(
        tables,
        "odd",
        [
            *edge_cases,
            make_message(3, 2, message_to=1),
            make_message(1, 2, message_to=3),
        ]
        * 2,
    )
    apply_batch(tables, "empty", [])
    assert_rows(tables.read(PAIRS_TABLE), [("1", "2", "A"), ("2", "3", "A")])
    assert_rows(
        tables.read(SUBSCRIPTIONS_TABLE), [(5, user) for user in ("1", "2", "3", "01")]
    )
    assert_rows(tables.read(LINKS_TABLE), [("1", "3")])
