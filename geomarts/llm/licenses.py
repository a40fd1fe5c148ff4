"""License detection by n-gram matching and diagonal voting.

Each word n-gram in a document is joined to the template n-grams on its hash. Where the document
quotes a template, the document and template positions differ by a constant offset, so the hits
(votes) fall on one diagonal. An inserted or deleted word shifts them to an adjacent diagonal, so
nearby diagonals are merged into bands. Each band with enough votes gives a candidate span, which is
verified by word-level alignment with the template. The vote threshold is derived from the maximum
edit distance, so candidate generation misses no match that the alignment would accept.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lag,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    stack,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from geomarts.llm import tasks
from geomarts.llm.documents import join_by_size, document_key, text_or_empty
from geomarts.llm.license_templates import (
    SEPARATOR_PATTERN,
    TEMPLATES,
    Template,
    split_license_words,
)
from geomarts.sources.scratch import materialize

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "stop": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "score": pa.float64(),
        }
    )
)


def _replace_separators() -> Column:
    return regexp_replace("text", SEPARATOR_PATTERN, " ")


def _words(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _hash_ngrams(texts: DataFrame, key: str, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return ``key``, ``place`` (position), ``size`` and ``gram`` (hash) for each word n-gram.

    Lowercases all letters, which is faster than lowercasing only A-Z and can only add votes.
    """
    tokenized = texts.select(key, _words(lower(_replace_separators())).alias("words"))
    exploded = tokenized.select(
        key, "words", posexplode("words").alias("place", "word")
    )
    position = col("place")
    window = [
        col("word"),
        *(get("words", position + i) for i in range(1, max(ngram_sizes))),
    ]
    stack_args = [
        arg for size in ngram_sizes for arg in (lit(size), xxhash64(*window[:size]))
    ]
    stacked_hashes = stack(lit(len(ngram_sizes)), *stack_args).alias("size", "gram")
    ngrams = exploded.select(
        key, position, (F.size("words") - position).alias("room"), stacked_hashes
    )
    return ngrams.where(col("size") <= col("room")).drop("room")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_sizes: Sequence[int]
) -> DataFrame:
    rows = [
        {
            "template": {
                "number": template_idx,
                "length": len(template.words),
                "gram_size": template.gram_size,
                "max_edits": template.max_edits,
                "min_votes": template.sure_votes(template.gram_size),
            },
            "text": template.text,
        }
        for template_idx, template in enumerate(templates)
    ]
    ngrams = _hash_ngrams(
        spark.createDataFrame(pa.Table.from_pylist(rows)), "template", ngram_sizes
    )
    filtered = ngrams.where(col("size") == col("template.gram_size"))
    return materialize(
        filtered.select("gram", "template", col("place").alias("offset")), "templates"
    )


def _find_candidate_spans(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return ``doc`` and ``spans``, the word ranges where a template meets its vote threshold."""
    ngram_sizes = sorted({template.gram_size for template in templates})
    template_ngrams = _build_template_ngrams(texts.sparkSession, templates, ngram_sizes)
    hits = join_by_size(
        _hash_ngrams(texts, "doc", ngram_sizes), template_ngrams, "gram", hot_keys=True
    )
    diagonal = col("diagonal")
    max_edits = col("template.max_edits")
    votes = hits.groupBy(
        "doc", "template", (col("place") - col("offset")).alias("diagonal")
    )

    window = Window.partitionBy("doc", "template").orderBy(diagonal)
    is_new_band = (diagonal - lag(diagonal).over(window) > max_edits).alias("apart")
    banded = (
        votes.count()
        .select("*", is_new_band)
        .withColumn("band", count_if("apart").over(window))
    )
    span = struct(
        col("template.number").alias("template"),
        greatest(lit(0), F.min(diagonal) - max_edits).alias("start"),
        (F.max(diagonal) + col("template.length") + max_edits).alias("stop"),
    )
    bands = banded.groupBy("doc", "template", "band")
    candidates = bands.agg(F.sum("count").alias("votes"), span.alias("span"))
    candidates = candidates.where(col("votes") >= col("template.min_votes"))
    return candidates.groupBy("doc").agg(collect_list("span").alias("spans"))


def _iter_alignments(
    template: Template, words: list[str]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edits, start, stop)`` for word ranges within the template's maximum edit distance.

    Uses semi-global edit distance, so a match can start at any word. Each dynamic programming cell
    packs the edit count and the alignment's start position into one integer.
    """
    if not template.max_edits:
        if words == template.words:
            yield 0, 0, len(words)
        return
    word_array = np.array(words, object)
    edit_cost = len(words) + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    row = np.arange(edit_cost)
    for word in template.words:
        substitution_costs = row[:-1] + (word_array != word) * edit_cost
        row = row + edit_cost
        row[1:] = np.minimum(row[1:], substitution_costs)
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    for stop in np.flatnonzero(row // edit_cost <= template.max_edits).tolist():
        yield *divmod(int(row[stop]), edit_cost), stop


def _verify_spans(
    words: list[str], spans: list[dict], templates: Sequence[Template]
) -> list[tuple]:
    """Return the matches in a document's spans, keeping the best of any overlapping fuzzy matches."""
    alignments = set()
    for span in spans:
        index, offset = span["template"], span["start"]
        for edits, start, stop in _iter_alignments(
            templates[index], words[offset : span["stop"]]
        ):
            alignments.add(
                (
                    edits / len(templates[index].words),
                    offset + start,
                    offset + stop,
                    index,
                )
            )
    covered, matches = np.zeros(len(words), bool), []
    for distance, start, stop, index in sorted(alignments):
        if templates[index].max_edits:
            if covered[start:stop].any():
                continue
            covered[start:stop] = True
        matches.append((start, stop, index, templates[index].label, 1 - distance))
    return sorted(matches)


def _verify_batches(batches: tasks.Batches, templates: Broadcast) -> tasks.Batches:
    for batch in batches:
        matches = [
            _verify_spans(
                split_license_words(row["text"]), row["spans"], templates.value
            )
            for row in tasks.iter_rows([batch])
        ]
        yield pa.record_batch(
            {"doc": batch["doc"], "matches": pa.array(matches, _MATCHES_TYPE)}
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Match license templates against each document, ignoring punctuation and ASCII case.

    Returns ``doc_id``, ``n_words`` and a sorted ``matches`` array for each input row. Each match
    has ``start`` and ``stop`` (zero-based word offsets), ``template`` (its index), ``label`` and
    ``score`` (1 minus the edits per template word). Templates that allow no edits report every
    occurrence, including overlapping ones.

    Null and empty texts have no words and no matches. Duplicate rows each get the same result as a
    single row, and null ids are processed normally. Long texts are not truncated, other columns
    are ignored, and empty input produces empty output.
    """
    if not templates:
        raise ValueError("there must be at least one template")
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    spans = materialize(_find_candidate_spans(texts, templates), "spans")
    candidates = join_by_size(texts, spans, "doc").dropDuplicates(["doc"])

    templates_bc = docs.sparkSession.sparkContext.broadcast(tuple(templates))
    schema = StructType([candidates.schema["doc"]]).add(
        "matches", from_arrow_type(_MATCHES_TYPE)
    )
    verified = tasks.map_batches(
        candidates, functools.partial(_verify_batches, templates=templates_bc), schema
    )

    word_counts = texts.select(
        "doc", F.size(_words(_replace_separators())).cast("long").alias("n_words")
    )
    matches = coalesce("matches", array().cast(schema["matches"].dataType)).alias(
        "matches"
    )
    joined = join_by_size(word_counts, materialize(verified, "matches"), "doc", "left")
    return joined.select(col("doc.id").alias("doc_id"), "n_words", matches)
