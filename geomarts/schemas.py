"""Input schemas and required-field validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StructType

PAYLOAD_FIELDS = {
    "message_id": "bigint",
    "message_from": "bigint",
    "message_to": "bigint",
    "message_ts": "timestamp_ntz",
    "reaction_from": "string",
    "user": "string",
    "subscription_user": "string",
    "subscription_channel": "bigint",
}
# Common optional payload fields. No job requires them; they pass through like unknown fields.
CONTENT_FIELDS = {
    "message": "string",
    "reaction_type": "string",
    "tags": "array<string>",
}
ENVELOPE_FIELDS = {
    "event_type": "string",
    "lat": "double",
    "lon": "double",
    "date": "date",
}
EVENT_COLUMNS = ("event", *ENVELOPE_FIELDS)

CITY_FIELDS = {
    "city": "string",
    "city_lat": "double",
    "city_lon": "double",
    "timezone": "string",
}


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def _event_ddl(payload_fields: dict[str, str]) -> str:
    return _ddl({"event": f"struct<{_ddl(payload_fields)}>", **ENVELOPE_FIELDS})


CORE_EVENT_SCHEMA = _event_ddl(PAYLOAD_FIELDS)
EVENT_SCHEMA = _event_ddl(PAYLOAD_FIELDS | CONTENT_FIELDS)
RAW_EVENT_SCHEMA = _event_ddl(
    PAYLOAD_FIELDS | CONTENT_FIELDS | {"message_ts": "string", "client": "string"}
)
LATE_EVENT_SCHEMA = f"{EVENT_SCHEMA}, received_at timestamp_ntz"


class MissingFieldsError(ValueError):
    """Raised when an input is missing required fields."""


def require_fields(schema: StructType, required: Iterable[str], source: str) -> None:
    """Raise if ``schema`` is missing a required field. Use ``a.b`` for nested struct fields.

    Spark does not always fail on its own: an explicit schema reads a missing field as null, and
    a missing column named ``user`` resolves to the name of the user running the job.
    """
    present = set(schema.names)
    for field in schema:
        if isinstance(field.dataType, StructType):
            present.update(f"{field.name}.{name}" for name in field.dataType.names)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingFieldsError(
            f"required fields missing from {source}: {', '.join(missing)}"
        )


def require_event_fields(schema: StructType, source: str = "the events") -> None:
    """Raise if ``schema`` is missing an envelope field or a payload field used by the marts."""
    payload_fields = [f"event.{name}" for name in PAYLOAD_FIELDS]
    require_fields(schema, [*ENVELOPE_FIELDS, *payload_fields], source)
