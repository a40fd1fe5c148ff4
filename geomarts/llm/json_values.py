"""Strict parsing, canonical serialization and schema validation for JSON in tool calls."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from typing import Any

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema constraint keyword to the type it applies to and its validation predicate.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
}
_STRUCTURE_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "required",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _parse_number(spelling: str) -> int | float:
    value = float(spelling)
    if not math.isfinite(value):
        raise ValueError(f"{spelling} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _parse_object(members: list[tuple[str, Any]]) -> dict:
    if len(result := dict(members)) < len(members):
        raise ValueError("a key is repeated")
    return result


def _children(value: Any) -> list:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if type(value) is list else []
    )


def parse(text: str) -> Any:
    """Parse a JSON string, raising ValueError if it is invalid or has no unique canonical form."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
    except RecursionError:
        raise ValueError("nested too deeply") from None
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (level := [child for parent in level for child in _children(parent)]):
            if re.search("[\ud800-\udfff]", canonical(value)):
                raise ValueError("half a surrogate pair")
            return value
    raise ValueError("nested too deeply")


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, compact separators and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def references(value: Any) -> set[str]:
    """Collect the id of every ``{"$ref": id}`` in a value. Each refers to a tool call's result."""
    if _is_reference(value):
        return {value["$ref"]}
    return set().union(*map(references, _children(value)))


def check_schema(schema: dict | bool) -> None:
    """Raise ValueError for schema keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unknown := set(schema)
        - set(_LIMIT_KEYWORDS)
        - _STRUCTURE_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - {"additionalProperties"}
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    element_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in (
        *element_schemas,
        *schema.get("anyOf", []),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def iter_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation. A reference matches any type."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    allowed_types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[json_type]
        for json_type in (
            [allowed_types] if type(allowed_types) is str else allowed_types
        )
    ):
        yield f"{path}: type"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield f"{path}: const"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if all(
        any(iter_violations(value, subschema))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, predicate) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing_keys = (key for key in schema.get("required", []) if key not in value)
        yield from (f"{path}.{key}: required" for key in missing_keys)
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(key, additional_schema)
            yield from iter_violations(value[key], property_schema, f"{path}.{key}")
