"""Quality rules: measures of each text, and removal of the lines that a host repeats."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from geomarts.functions.columns import let
from geomarts.llm.documents import (
    join_by_size,
    document_key,
    collapse_whitespace,
    text_or_empty,
    word_count,
    words,
)
from geomarts.sources.scratch import materialize

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """The limits by which lines are removed and documents rejected.

    A text fails by itself with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated windows. A line is boilerplate in a host if it is in
    more than ``max_line_documents`` of its documents and in more than ``max_line_share`` of them.
    A document is depleted if removal leaves it fewer than ``min_words`` words, or less than
    ``min_share_left`` of those it had.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_share_left: float = 0.25


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once; they must sort by that key."""

    def neighbours(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_twin)

    return let(sort_array(items), neighbours)


def _count_repeated_words(tokens: Column) -> Column:
    """How many words lie in a window that the text has more than once.

    Sorting short hashes finds the few suspects cheaply. Their words are then compared.
    """

    def window(start: Column) -> list[Column]:
        return [tokens[start + step] for step in range(WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(start)

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        new = transform(starts, lambda at, i: least(at - get(starts, i - 1), width))
        return aggregate(new, lit(0), lambda total, more: total + more)

    width = lit(WINDOW_WORDS)
    entries = transform(sequence(lit(0), size(tokens) - width), hashed)
    suspects = _filter_repeated_items(entries, lambda entry: shiftright(entry, 32))
    repeated = _filter_repeated_items(
        transform(suspects, spelled), lambda entry: entry["words"]
    )
    count = let(sort_array(repeated["start"]), covered)
    return when(size(tokens) > width, count).otherwise(0)


def _compute_metrics(text: Column) -> Column:
    """Generates the ``MEASURES``; as a generator, it is computed once whatever filters follow."""

    def of(tokens: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(lines, lambda worded: size(worded) - size(array_distinct(worded))),
            _count_repeated_words(tokens),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return inline(transform(array(words(text)), of))


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """Per row, stored: its ``lines``, each null if blank or else its ``hash`` and ``words``."""

    def described(normal: Column) -> Column:
        gaps = octet_length(normal) - octet_length(replace(normal, lit(" ")))
        line = struct(xxhash64("host", normal).alias("hash"), (gaps + 1).alias("words"))
        return when(normal != "", line)

    # Lowered line by line, since the cost of some letters grows with the length of the string.
    lines = transform(
        split(regexp_replace("text", "[0-9]+", "0"), "\n"),
        lambda line: let(trim(collapse_whitespace(lower(line))), described),
    )
    host_hash = xxhash64(host).alias("host")
    rows = docs.select(document_key(host), host_hash, text_or_empty().alias("text"))
    return materialize(rows.select("doc", "host", lines.alias("lines")), "lines")


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """The ``hash`` of each line that passes both limits in its host."""
    hashes = lines.select("host", col("lines.hash").alias("hashes"))
    # Copies have equal lines, so that any one of them stands for all.
    texts = hashes.withColumn("content", xxhash64("hashes")).dropDuplicates(
        ["host", "content"]
    )
    texts = materialize(texts.drop("content"), "texts")
    hosts = materialize(
        texts.groupBy("host").agg(F.count("*").alias("host_texts")), "hosts"
    )
    each_once = explode(array_distinct(array_compact("hashes"))).alias("hash")
    counts = texts.select("host", each_once).groupBy("host", "hash").count()
    counts = materialize(
        counts.filter(col("count") > rules.max_line_documents), "line-counts"
    )
    shares = join_by_size(counts, hosts, "host", hot_keys=True)
    return shares.filter(
        col("count") > rules.max_line_share * col("host_texts")
    ).select("hash")


def _find_boilerplate(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Per ``doc`` with frequent lines: their numbers, ``removed_lines``, and ``removed_words``."""
    lines = _hash_lines(docs, host)
    numbered = lines.select("doc", posexplode("lines").alias("number", "line"))
    worded = numbered.filter(col("line").isNotNull()).select("doc", "number", "line.*")
    found = join_by_size(
        worded, _find_frequent_lines(lines, rules), "hash", "left_semi", hot_keys=True
    )
    in_order = sort_array(collect_set(struct("number", "words")))
    n_words = aggregate(in_order["words"], lit(0), lambda total, more: total + more)
    removed = in_order["number"].alias("removed_lines"), n_words.alias("removed_words")
    return materialize(found.groupBy("doc").agg(*removed), "boilerplate")


def _evaluate_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Texts are measured as they are read, and enter the join only if ``clean_text`` is wanted."""
    rows = docs.select(document_key(host), struct("*").alias("row"))
    text = coalesce(col("row.text").cast("string"), lit(""))
    measured = rows.select("*", _compute_metrics(text))
    joined = join_by_size(measured, _find_boilerplate(docs, host, rules), "doc", "left")

    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return concat_ws("\n", transform(numbers, lambda number: lines[number]))

    touched = col("removed_words").isNotNull()
    n_words = col("n_words")
    words_left = n_words - zeroifnull("removed_words")
    needed = greatest(lit(rules.min_words), rules.min_share_left * n_words)
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    judged = joined.withColumns(
        {
            "clean_text": when(touched, let(split(text, "\n"), remaining)).otherwise(
                text
            ),
            "n_words_left": words_left,
            "base_failed": (n_words < rules.min_words) | repetitive,
            "depleted": touched & (words_left < needed),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        }
    )
    return judged.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure each text, strip its host's boilerplate lines, and tell whether it is worth keeping.

    Returns per row ``doc_id`` and these measures of the original text: ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in five-word windows that occur twice or more). Then come
    ``base_failed``, ``kept``, ``depleted``, ``n_words_left``, ``removed_lines`` (numbers from 0)
    and ``clean_text``.

    Lines compare without regard to case, white space and the value of numbers; blank lines stay.
    Documents of a host whose lines are all equal count as one, so copies don't make each other
    boilerplate and are left to deduplication. Repeated rows thus each get the result of one.
    Null hosts form one host, null ids are judged like others, and null or empty texts fail for
    want of words. Long texts are read whole, other columns are ignored, no rows give no rows.
    """
    verdict = (
        "base_failed",
        "kept",
        "depleted",
        "n_words_left",
        "removed_lines",
        "clean_text",
    )
    return _evaluate_rules(docs, host, rules).select(
        col("doc.id").alias("doc_id"), *METRIC_COLUMNS, *verdict
    )


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with boilerplate removed from ``text``."""
    kept = _evaluate_rules(docs, host, rules).filter("kept")
    cleaned = col("row").withField("text", col("clean_text"))
    return kept.select(cleaned.alias("row")).select("row.*")
