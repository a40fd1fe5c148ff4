"""PageRank over the directed contact graph, with a guaranteed relative error bound.

With uniform restarts, PageRank is proportional to the solution of ``x = 1 + A x``, where ``A``
distributes each user's damped weight evenly over their outgoing edges. Dangling nodes then need no
special handling. If the max norm of the residual ``1 + A x - x`` is at most ``e``, every entry of
``x`` has a relative error of at most ``e``, which gives an exact stopping criterion.

The residual is propagated along the edges several times between checkpoints. The steps are then
combined by least squares, which takes less than half the passes of plain power iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, lit

from geomarts.operators.contacts import symmetrise_pairs
from geomarts.operators.skew import SaltedRows, lookup_join
from geomarts.sources.scratch import materialize

DAMPING = 0.85
_STEPS_PER_CHECKPOINT = 8


def contact_pagerank(
    contacts: DataFrame, damping: float = DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Compute each user's degrees and PageRank ``score``, to a relative error of ``tolerance``.

    ``contacts`` must contain distinct directed edges, and is scanned several times.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie in [0, 1), and the tolerance must be positive"
        )
    edges = contacts.select(
        F.col("message_from").alias("sender"), "message_from", "message_to"
    )
    outgoing = F.col("user_id") == F.col("sender")
    users = materialize(
        symmetrise_pairs(edges, "message_from", "message_to")
        .groupBy("user_id")
        .agg(
            count_if(~outgoing).alias("in_degree"),
            count_if(outgoing).alias("out_degree"),
        ),
        "degrees",
    )
    edge_weight = (damping / F.col("out_degree")).alias("share")
    weighted = lookup_join(
        edges, users.withColumnRenamed("user_id", "sender"), ["sender"]
    ).select("sender", F.col("message_to").alias("user_id"), edge_weight)
    transitions = SaltedRows(materialize(weighted, "shares"), ["sender"])

    state = users.withColumns({"weight": lit(0.0), "residual": lit(1.0)})
    error = 1.0
    # Normalising the weights to sum to 1 can double their relative error.
    while error > tolerance / (2 + tolerance):
        state, error = _combine_steps(
            materialize(_propagate_residual(state, transitions), "rank-steps")
        )
    total_weight = state.agg(F.sum("weight")).first()[0] or 1.0
    return state.select(*users.columns, (F.col("weight") / total_weight).alias("score"))


def _propagate_residual(state: DataFrame, transitions: SaltedRows) -> DataFrame:
    """Add ``step_n`` columns holding the residual after ``n`` propagation steps.

    Each pass propagates all earlier steps at once, so the query plan stays linear, not branching.
    """
    initial = state.select("user_id", F.col("residual").alias("step_0"))
    steps = initial
    for step in range(1, _STEPS_PER_CHECKPOINT + 1):
        contributions = [f"share * step_{n} AS step_{n + 1}" for n in range(step)]
        totals = [
            expr(f"coalesce(sum(step_{n}), 0) AS step_{n}") for n in range(step + 1)
        ]
        steps = (
            transitions.join(steps.withColumnRenamed("user_id", "sender"))
            .selectExpr("user_id", *contributions)
            .unionByName(initial, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(*totals)
        )
    return state.join(steps, "user_id")


def _linear_combination(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(f"{weight:.17e} * step_{n}" for n, weight in enumerate(weights))
    )


def _residual_after(coeffs: np.ndarray) -> Column:
    """Return the residual after adding ``coeffs[n] * step_n`` to the weights for each ``n``."""
    return _linear_combination(np.append(1.0, coeffs) - np.append(coeffs, 0.0))


def _combine_steps(steps: DataFrame) -> tuple[DataFrame, float]:
    """Return the next state and its maximum absolute residual."""
    size = _STEPS_PER_CHECKPOINT + 1
    upper = np.triu_indices(size)
    products = [f"coalesce(sum(step_{i} * step_{j}), 0)" for i, j in zip(*upper)]
    gram = np.zeros((size, size))
    gram[upper] = gram.T[upper] = steps.selectExpr(*products).first()
    diff_op = np.eye(size, size - 1) - np.eye(size, size - 1, -1)
    fitted = np.linalg.lstsq(
        diff_op.T @ gram @ diff_op, diff_op.T @ gram[0], rcond=1e-13
    )[0]

    # Power iteration always reduces the residual's L1 norm, so choosing the better of it and the
    # least-squares fit guarantees convergence.
    candidates = [fitted, np.ones(size - 1)]
    abs_residuals = [F.abs(_residual_after(coeffs)) for coeffs in candidates]
    norms = steps.agg(*(array(F.sum(col), F.max(col)) for col in abs_residuals)).first()
    (_, error), coeffs = min(zip(norms, candidates), key=lambda pair: pair[0][0] or 0.0)
    state = steps.withColumns(
        {
            "weight": F.col("weight") + _linear_combination(coeffs),
            "residual": _residual_after(coeffs),
        }
    )
    return state.drop(*(f"step_{n}" for n in range(size))), error or 0.0
