"""Weighted source mixing using pivotal sampling (dependent rounding).

A source's target determines the sampling rate of its documents, for example 1.3 copies each. The
integer part is always taken. Fractional parts are rounded pairwise: expected word mass is moved at
random between two documents, preserving both expectations, until one is fully selected or rejected
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
1998). Each step conserves total mass, so a source ends within one document of its target, whereas
the error of independent Bernoulli sampling grows with the square root of the source size.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from geomarts.llm.documents import (
    join_by_size,
    document_key,
    pack_documents,
    text_or_empty,
    word_count,
)
from geomarts.llm.prefix_sums import with_prefix_sums
from geomarts.sources.scratch import materialize

# Candidates per node of the reduction tree: the average for leaves, the maximum for internal nodes.
FAN_IN = 64


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("pool")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = materialize(
        docs.select(col("source").cast("string")).distinct(), "sources"
    )
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], {"rank": lit(1)})
    index = (col("rank") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[index].alias("weight")
    )


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources (water-filling)."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        sums = F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(
            when(~is_capped, weight)
        )
        capped_total, uncapped_weight = sources.filter(weight > 0).agg(*sums).first()
        if not uncapped_weight or (budget - capped_total) / uncapped_weight <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = (budget - capped_total) / uncapped_weight


def _sampling_candidate(doc: Column, size: Column, mass: Column) -> Column:
    """Build a candidate for an extra copy of ``size`` words, with probability ``mass / size``."""
    return struct(doc.alias("doc"), size.alias("size"), mass.alias("mass"))


def _sampling_state(residual: Column, selected: Column) -> Column:
    return struct(residual.alias("residual"), selected.alias("winners"))


def _pivotal_step(state: Column, candidate: Column, random_value: Column) -> Column:
    """Transfer mass between two candidates until one is fully selected or has no mass left."""
    residual = state["residual"]
    selected = state["winners"]
    mass = residual["mass"] + candidate["mass"]

    def transfer(recipient: Column, donor: Column) -> Column:
        remainder = _sampling_candidate(
            donor["doc"], donor["size"], mass - recipient["size"]
        )
        recipient_selected = _sampling_state(
            remainder, array_append(selected, recipient["doc"])
        )
        donor_rejected = _sampling_state(
            _sampling_candidate(recipient["doc"], recipient["size"], mass), selected
        )
        return when(mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    max_mass = least(residual["size"], mass)
    min_mass = greatest(lit(0.0), mass - candidate["size"])
    residual_receives = (
        random_value * (max_mass - min_mass) < residual["mass"] - min_mass
    )
    return when(residual_receives, transfer(residual, candidate)).otherwise(
        transfer(candidate, residual)
    )


def _run_pivotal_sampling(candidates: DataFrame, seed: int, level: int) -> DataFrame:
    """Reduce each ``node`` to ``winners`` (documents given an extra copy) and one ``residual``."""

    def merge_candidate(state: Column, candidate: Column) -> Column:
        random_bits = xxhash64(lit(seed), lit(level), candidate["doc"])
        return _pivotal_step(
            state, candidate, shiftrightunsigned(random_bits, 11) / float(2**53)
        )

    sorted_candidates = sort_array(collect_list("residual")).alias("field")
    nodes = candidates.groupBy("pool", "node").agg(sorted_candidates)
    initial_state = _sampling_state(col("field")[0], F.slice("field.doc", 1, 0))
    final_state = aggregate(
        F.slice("field", 2, F.size("field")), initial_state, merge_candidate
    )
    return materialize(
        nodes.select("pool", "node", inline(array(final_state))), "duels"
    )


def _sample_extra_copies(
    doc_rates: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Return the documents whose fractional sampling rate is rounded up to an extra copy."""
    fraction = col("rate") % 1
    leaf = pmod(xxhash64(lit(seed), "doc"), ceil(col("source_rows") / FAN_IN))
    size = F.sum("size").cast("double")
    mass = F.sum("size") * F.max(fraction)
    nodes = (
        doc_rates.filter((fraction > 0) & (col("size") > 0))
        .groupBy("pool", leaf.alias("node"), "doc")
        .agg(_sampling_candidate(col("doc"), size, mass).alias("residual"))
    )
    selected_by_level = []
    while not selected_by_level or FAN_IN ** len(selected_by_level) < max_source_rows:
        sampled = _run_pivotal_sampling(nodes, seed, level=len(selected_by_level))
        selected_by_level.append(sampled.select(explode("winners").alias("doc")))
        nodes = sampled.withColumn("node", floor(col("node") / FAN_IN))
    # The root's residual has nothing left to pair with, so round it to minimise the target error.
    selected_at_root = nodes.filter(
        2 * col("residual.mass") >= col("residual.size")
    ).select("residual.doc")
    return materialize(
        functools.reduce(DataFrame.unionByName, selected_by_level, selected_at_root),
        "rounded-up",
    )


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: int, seed: int
) -> DataFrame:
    if scale < 0 or max_epochs < 1:
        raise ValueError(
            "scale must not be negative, and max_epochs must be at least 1"
        )
    sizes = docs.select(
        document_key("source"), _source_key(), word_count(text_or_empty()).alias("size")
    )
    sizes = materialize(sizes, "sizes")
    sources = sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy(_source_key()).agg(
        F.max(weight).alias("weight")
    )
    sources = materialize(
        sources.join(valid_weights, "pool", "left").fillna({"weight": 0.0}), "sources"
    )
    total_words, max_source_rows = sources.agg(
        F.sum("source_size"), F.max("source_rows")
    ).first()

    targets = _allocate_source_budgets(sources, scale * (total_words or 0), max_epochs)
    source_rates = targets.withColumn(
        "rate", zeroifnull(try_divide("target", "source_size"))
    )
    doc_rates = join_by_size(sizes, source_rates, "pool", hot_keys=True)
    extra_copies = _sample_extra_copies(
        doc_rates, max_source_rows or 0, seed
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + zeroifnull("extra")).cast("int")
    return join_by_size(doc_rates, extra_copies, "doc", "left").withColumn(
        "copies", copies
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A budget of ``scale`` times the total word count is allocated across sources (column ``source``)
    according to ``weights``, a table of ``source`` and ``weight``. No source or document is sampled
    more than ``max_epochs`` times. Returns ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (the source's budget), ``copies`` and ``taken`` (sampled words) for
    each input row. A source deviates from its target by at most half of its longest document. The
    result depends on the rows and the seed, not on partitioning or row order.

    Null sources are treated as one source. Sources without a positive, finite weight are not
    sampled, and if a source has several weights the largest is used. Null and empty texts have size
    0 and get only the integer part of their source's sampling rate. Duplicate rows are all counted
    and get the same number of copies. Null ids are processed normally, other columns are ignored,
    and empty input produces empty output.
    """
    return _compute_copy_counts(docs, weights, scale, max_epochs, seed).select(
        col("doc.id").alias("doc_id"),
        col("pool.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
        (col("size") * col("copies")).alias("taken"),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from ``plan_mix``."""
    plan = _compute_copy_counts(docs, weights, scale, max_epochs, seed)
    copy_counts = materialize(
        plan.filter(col("copies") > 0).select("doc", "copies").distinct(), "mix"
    )
    rows = join_by_size(pack_documents(docs, "source"), copy_counts, "doc")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
