"""Strict parsers for raw text files. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    translate,
    trim,
    when,
)

_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?)Z?\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(?:[,.]\d+)?\z"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf" *+({_QUOTED_PATTERN}(?= *;)|[^;]*+) *;"


def parse_utc_timestamp(text: Column) -> Column:
    """Read ``2022-06-22 08:15:00``, with an optional ``T``, fraction and ``Z``.

    Digits beyond the microsecond are cut off. Days and hours that don't exist give null.
    """
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_decimal(text: Column) -> Column:
    """Parse a plain number with a decimal comma or point, such as ``-33,87``."""
    return when(text.rlike(_DECIMAL_PATTERN), translate(text, ",", ".").cast("double"))


def split_semicolon_fields(line: Column) -> Column:
    """Split a ``;``-delimited line into unquoted, trimmed fields.

    A double-quoted field may contain ``;`` and quotes escaped by doubling. Unlike Spark's CSV
    reader, this preserves an unmatched quote instead of consuming the following fields.
    """

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return trim(
            when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped).otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(line, lit(";")), lit(_FIELD_PATTERN), 1), unquote
    )
