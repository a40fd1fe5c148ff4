"""User embeddings in which similar channels, contacts and cities give high cosine similarity.

This is latent semantic analysis with users as documents. The leading subspace of the user-feature
matrix is found by randomized power iteration (Halko, Martinsson and Tropp, 2011), with each matrix
product implemented as a join and a sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pandas_udf,
    sqrt,
    xxhash64,
)

from geomarts.operators.contacts import symmetrise_pairs
from geomarts.operators.skew import SaltedRows, lookup_join
from geomarts.sources.scratch import materialize

DIMENSIONS = 32
_POWER_ITERATIONS = 3


def extract_user_features(
    subscriptions: DataFrame, links: DataFrame, geocoded: DataFrame
) -> DataFrame:
    """Return distinct pairs of ``user_id`` (as a string) and a hashed channel, contact or city.

    Each user counts as their own contact, so two linked users share both contact features.
    """

    def hash_features(df: DataFrame, kind: str, value_col: str) -> DataFrame:
        feature_hash = xxhash64(lit(kind), value_col).alias("trait")
        return df.select(col("user_id").cast("string"), feature_hash)

    contacts = symmetrise_pairs(links).withColumn(
        "contact", explode(array("user_id", "other_id"))
    )
    return (
        hash_features(subscriptions, "channel", "channel_id")
        .union(hash_features(contacts, "contact", "contact"))
        .union(hash_features(geocoded, "city", "city"))
        .distinct()
    )


def _weight_features(features: DataFrame) -> DataFrame:
    """Down-weight each entry by its feature's frequency and its user's feature count."""
    users_per_feature = features.groupBy("trait").agg(
        count("*").cast("double").alias("holders")
    )
    features_per_user = features.groupBy("user_id").agg(count("*").alias("held"))
    with_counts = lookup_join(
        lookup_join(features, users_per_feature, ["trait"]),
        features_per_user,
        ["user_id"],
    )
    weight = 1 / sqrt((col("holders") + 1) * (col("held") + 1))
    return with_counts.select("user_id", "trait", weight.alias("weight"))


def _whiten_and_normalise(vectors: DataFrame, dimensions: int) -> Column:
    """Return ``vector`` partially whitened and L2-normalised.

    Without whitening, the top few components dominate. Full whitening would give equal weight to
    the weakest components, which are mostly noise. The leading component is dropped because all
    users share it, so it would make everyone look similar.
    """

    def compute_partial_gram(batches):
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = np.array(batch["vector"].tolist()).reshape(-1, dimensions)
            gram += matrix.T @ matrix
        yield pd.DataFrame({"entry": np.arange(gram.size), "product": gram.ravel()})

    partials = vectors.select("vector").mapInPandas(
        compute_partial_gram, "entry long, product double"
    )
    gram = np.zeros((dimensions, dimensions))
    for entry, product in partials.groupBy("entry").sum("product").collect():
        gram.flat[entry] = product
    eigvals, eigvecs = np.linalg.eigh(gram)
    mask = eigvals > 1e-10 * eigvals.max()
    if mask.sum() > 1:
        mask[eigvals.argmax()] = False
    whitening = (eigvecs[:, mask] / eigvals[mask] ** 0.25) @ eigvecs[:, mask].T

    @pandas_udf("array<float>")
    def whiten(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch) @ whitening
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return pd.Series(
            list((matrix / np.where(norms > 0, norms, 1)).astype(np.float32))
        )

    return whiten("vector")


def embed_users(
    features: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` per user from the output of ``extract_user_features``.

    The dot product of two embeddings is their cosine similarity.
    """
    matrix = materialize(
        _weight_features(materialize(features, "traits")), "trait-weights"
    )
    by_user = SaltedRows(matrix, ["user_id"])
    by_feature = SaltedRows(matrix, ["trait"])
    dimension_cols = [f"d{i}" for i in range(dimensions)]
    products = [expr(f"sum(weight * {name}) AS {name}") for name in dimension_cols]
    random_products = [
        expr(f"sum(weight * hash(trait, {seed}, {i})) / pow(2, 31) AS {name}")
        for i, name in enumerate(dimension_cols)
    ]

    user_vectors = matrix.groupBy("user_id").agg(*random_products)
    for _ in range(_POWER_ITERATIONS):
        feature_vectors = by_user.join(user_vectors).groupBy("trait").agg(*products)
        user_vectors = (
            by_feature.join(feature_vectors).groupBy("user_id").agg(*products)
        )
    vectors = materialize(
        user_vectors.select("user_id", array(*dimension_cols).alias("vector")),
        "vectors",
    )
    return vectors.select(
        "user_id", _whiten_and_normalise(vectors, dimensions).alias("embedding")
    )
