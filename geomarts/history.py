"""Event history and the derived tables shared by most analyses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from geomarts.operators import channels, contacts, messages, recommendations, travel
from geomarts.operators.events import (
    ACTOR_COLUMN,
    attach_user_city,
    date_span,
    flatten_events,
    with_actor,
)
from geomarts.schemas import require_event_fields
from geomarts.sources.scratch import materialize


class EventHistory:
    """Events and their derived tables, each built lazily and at most once.

    Tables that are small relative to the events are materialized, so they are cheap to reuse.
    ``cities`` is the city directory, or a callable that loads it.
    """

    def __init__(self, events: DataFrame, cities: DataFrame | Callable[[], DataFrame]):
        require_event_fields(events.schema)
        self.events = events
        self._cities = cities

    @cached_property
    def cities(self) -> DataFrame:
        """The city directory."""
        return self._cities if isinstance(self._cities, DataFrame) else self._cities()

    @cached_property
    def span(self) -> tuple[dt.date | None, dt.date | None]:
        """The first and last event dates, or ``(None, None)`` if there are no events."""
        return date_span(self.events)

    def days_before_end(self, days: int) -> dt.date:
        """Subtract ``days`` from the last event date, or from today if there are no events."""
        return (self.span[1] or dt.date.today()) - dt.timedelta(days=days)

    def until(self, cutoff: dt.date) -> EventHistory:
        """Return the history up to and including ``cutoff``."""
        return EventHistory(
            self.events.filter(col("date") <= cutoff), lambda: self.cities
        )

    @cached_property
    def acted(self) -> DataFrame:
        """Flattened events with the actor column. Not materialized."""
        return with_actor(flatten_events(self.events))

    @cached_property
    def located(self) -> DataFrame:
        """Deduplicated messages, geocoded to the nearest city. Not materialized."""
        return messages.events_closest_city(self.events, self.cities)

    @cached_property
    def tracks(self) -> DataFrame:
        """The user, city and ordering columns of the geocoded messages, materialized for reuse."""
        projected = self.located.select("user_id", "city", *messages.MESSAGE_ORDER)
        return materialize(projected, "tracks")

    @cached_property
    def stays(self) -> DataFrame:
        """Each user's stays in cities."""
        return materialize(travel.city_stays(self.tracks), "stays")

    @cached_property
    def latest(self) -> DataFrame:
        """Each user's latest city and position."""
        return materialize(messages.latest_location(self.located), "latest")

    @cached_property
    def zoned(self) -> DataFrame:
        """Each event's actor, date and type, with the actor's latest city. Not materialized."""
        return attach_user_city(
            self.acted.select(ACTOR_COLUMN, "date", "event_type"), self.latest
        )

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Each user's channel subscriptions."""
        return materialize(channels.channel_subscriptions(self.acted), "subscriptions")

    @cached_property
    def links(self) -> DataFrame:
        """User pairs with at least one message in either direction."""
        return materialize(contacts.contact_links(self.acted), "links")

    @cached_property
    def recommended(self) -> DataFrame:
        """Recommended friend pairs. Not materialized."""
        subscriptions = channels.channel_subscriptions(self.acted)
        return recommendations.recommended_pairs(subscriptions, self.links, self.latest)
