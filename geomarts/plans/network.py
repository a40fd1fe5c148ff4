"""Plans that analyse the user messaging graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import communities, contacts, graph, pagerank
from geomarts.operators.recommendations import PAIR_COLUMNS
from geomarts.plans.snapshot import read_history
from geomarts.sources.scratch import materialize


def message_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed sender-to-recipient edge list."""
    return contacts.message_contacts(
        contacts.contact_links(read_history(spark, data_dir).acted)
    )


def city_contact_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messaging activity by city pair."""
    history = read_history(spark, data_dir)
    return contacts.city_contact_matrix(
        contacts.message_contacts(history.links), history.latest
    )


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with no direct contact and at least two mutual friends."""
    return graph.friends_of_friends(read_history(spark, data_dir).links)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return graph.contact_triangles(read_history(spark, data_dir).links)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return graph.contact_components(read_history(spark, data_dir).links)


def contact_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank as a measure of influence."""
    return pagerank.contact_pagerank(
        materialize(message_contacts(spark, data_dir), "contacts")
    )


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return communities.contact_communities(read_history(spark, data_dir).links)


def recommendation_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance between the users of each recommended pair."""
    history = read_history(spark, data_dir)
    return graph.with_hops(
        materialize(history.recommended.select(*PAIR_COLUMNS), "pairs"), history.links
    )


def infer_city_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city for users who never share a position, based on their friends' cities."""
    history = read_history(spark, data_dir)
    return graph.infer_cities(history.links, history.latest)
