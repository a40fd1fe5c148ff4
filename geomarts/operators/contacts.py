"""Edge lists for the graph of messages between users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from geomarts.operators.skew import lookup_join


def contact_links(events: DataFrame) -> DataFrame:
    """Return one row per user pair (``user_a < user_b``) with a message in either direction.

    ``a_to_b`` and ``b_to_a`` hold each direction's ``first_date`` and ``last_date``, which are null
    if it has no messages. Aggregating both directions together avoids a self-join for ``two_way``.
    """
    sender = col("message_from")
    recipient = col("message_to")

    def agg_dates(direction: Column) -> Column:
        date = when(direction, col("date"))
        return struct(F.min(date).alias("first_date"), F.max(date).alias("last_date"))

    two_way = (
        col("a_to_b.first_date").isNotNull() & col("b_to_a.first_date").isNotNull()
    )
    return (
        events.filter((col("event_type") == "message") & (sender != recipient))
        .groupBy(
            least(sender, recipient).alias("user_a"),
            greatest(sender, recipient).alias("user_b"),
        )
        .agg(
            agg_dates(sender < recipient).alias("a_to_b"),
            agg_dates(sender > recipient).alias("b_to_a"),
        )
        .withColumn("two_way", two_way)
    )


def reaction_links(events: DataFrame) -> DataFrame:
    """Return a (``user_a``, ``user_b``) edge for each reaction to another user's message."""
    event_type = col("event_type")
    reactor = col("reaction_from").try_cast("bigint")
    authors = (
        events.filter((event_type == "message") & col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.min("message_from").alias("author"))
    )
    reactions = (
        events.filter(
            (event_type == "reaction")
            & (reactor.cast("string") == col("reaction_from"))
        )
        .select("message_id", reactor.alias("reactor"))
        .dropna()
    )
    endpoints = ("reactor", "author")
    return (
        lookup_join(reactions, authors, ["message_id"])
        .filter(col("reactor") != col("author"))
        .select(least(*endpoints).alias("user_a"), greatest(*endpoints).alias("user_b"))
    )


def first_contact_date() -> Column:
    """Return the date of a link's earliest message in either direction."""
    return least("a_to_b.first_date", "b_to_a.first_date")


def message_contacts(links: DataFrame) -> DataFrame:
    """Return one directed edge per sender and recipient, with first and last message dates."""

    def build_edge(sender: str, recipient: str, dates: str) -> Column:
        return struct(
            col(sender).alias("message_from"),
            col(recipient).alias("message_to"),
            col(dates).alias("dates"),
        )

    edges = array(
        build_edge("user_a", "user_b", "a_to_b"),
        build_edge("user_b", "user_a", "b_to_a"),
    )
    return (
        links.select(inline(edges), "two_way")
        .select("message_from", "message_to", "dates.*", "two_way")
        .filter(col("first_date").isNotNull())
    )


def symmetrise_pairs(
    pairs: DataFrame, left: str = "user_a", right: str = "user_b"
) -> DataFrame:
    """Emit each pair in both directions as ``user_id`` and ``other_id``, keeping other columns."""
    directions = [
        struct(col(src).alias("user_id"), col(dst).alias("other_id"))
        for src, dst in ((left, right), (right, left))
    ]
    extra_columns = [name for name in pairs.columns if name not in (left, right)]
    return pairs.select(inline(array(*directions)), *extra_columns)


def friendships(links: DataFrame) -> DataFrame:
    """Return mutual contacts in both directions as ``user_id`` and ``other_id``."""
    return symmetrise_pairs(links.filter("two_way").select("user_a", "user_b"))


def linked_users(links: DataFrame) -> DataFrame:
    """Return each ``user_id`` that appears in a link, with its link count as ``degree``."""
    return symmetrise_pairs(links).groupBy("user_id").agg(count("*").alias("degree"))


def city_contact_matrix(contacts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count directed contacts by the sender's and recipient's current city (null if unknown).

    Both inputs are read twice.
    """
    cities = locations.select("user_id", "act_city")
    contacts_from_city = F.sum("contacts").over(Window.partitionBy("from_city"))
    return (
        lookup_join(
            contacts, cities.toDF("message_to", "to_city"), ["message_to"], "left"
        )
        .groupBy("message_from", "to_city")
        .agg(count("*").alias("contacts"), count_if("two_way").alias("two_way"))
        .join(cities.toDF("message_from", "from_city"), "message_from", "left")
        .groupBy("from_city", "to_city")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("two_way").alias("two_way_contacts"),
            count("*").alias("senders"),
        )
        .withColumn("share", col("contacts") / contacts_from_city)
    )
