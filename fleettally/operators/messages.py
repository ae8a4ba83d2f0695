"""The wire format: encoding transmissions as JSON, and decoding and validating arrivals."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    split,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)

from fleettally.functions import strict_json
from fleettally.functions.times import YEAR_2100_MS
from fleettally.functions.values import let
from fleettally.schemas import DOUBLE, INT, PAYLOAD, STRING, WIRE_MESSAGE

# Fast path: nearly all bodies use a canonical layout, with the six fields in order, no escapes,
# and values whose length guarantees they are in range. These need no further validation, and
# splitting them on quotes is several times faster than strict JSON parsing.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(32))
_PLAIN_STRING = rf'"[^"\\{_CONTROL_CHARACTERS}]*"'
_CANONICAL_FIELD_PATTERNS = (
    f'"id":{_PLAIN_STRING}',
    f'"di":{_PLAIN_STRING}',
    r'"dt":"[0-3]\d{12}"',
    f'"c":{_PLAIN_STRING}',
    r'"m1":(?:0|[1-9]\d{0,8})',
    r'"m2":(?:0|[1-9]\d{0,15})(?:\.\d+)?',
)
_CANONICAL_LAYOUT_PATTERN = r"\A\{" + ", ?".join(_CANONICAL_FIELD_PATTERNS) + r"\}\z"


def encode(log: DataFrame) -> DataFrame:
    """Encode each transmission as a single-line JSON ``body`` with its ``sender``.

    ``enqueued_at`` is set to the send time.
    """
    fields = [
        col(field.name).cast(field.dataType).alias(field.name) for field in WIRE_MESSAGE
    ]
    return log.select(
        col("di").alias("sender"),
        timestamp_millis("st").alias("enqueued_at"),
        to_json(struct(fields), {"ignoreNullFields": "false"}).alias("body"),
    )


def with_wire_fields(messages: DataFrame) -> DataFrame:
    """Add the six fields of each trusted ``body`` using the wire schema, without validation."""
    return messages.select("*", inline(array(from_json("body", WIRE_MESSAGE))))


def decode(arrivals: DataFrame) -> DataFrame:
    """Add the six typed fields of each ``body``, or a ``reason`` for rejecting it.

    Supports batch and streaming DataFrames, and never raises on an invalid body. The reason is
    the first of these that applies:

    * ``malformed``: not exactly one strict JSON object;
    * ``bad_key``: ``id``, ``di`` or ``c`` is not a string;
    * ``bad_time``: ``dt`` is not a digits-only timestamp (quoted or unquoted) before 2100;
    * ``bad_measure``: ``m1`` is not a 32-bit integer, or ``m2`` is not a finite number. Either
      may be null or absent.
    """
    return (
        arrivals.withColumn("_parsed", _parse_non_canonical_body())
        .withColumn("_parts", when(col("_parsed").isNull(), split("body", '"')))
        .select(
            *arrivals.columns,
            inline(array(coalesce("_parsed", _message_from_parts("_parts")))),
        )
    )


def with_device_time(arrivals: DataFrame) -> DataFrame:
    """Add the same ``dt`` as ``decode`` at lower cost. It is null for an invalid body."""
    canonical_dt = substring_index(substring_index("body", '"', 12), '"', -1).cast(
        "long"
    )
    parsed = let(strict_json.parse("body", PAYLOAD), _message_from_json)
    time_ms = when(has_canonical_layout(), canonical_dt).otherwise(parsed["dt"])
    return arrivals.select("*", explode(array(time_ms)).alias("dt"))


def repair_messages(arrivals: DataFrame) -> DataFrame:
    """Add the six fields of each ``body``, falling back to hub metadata for invalid values.

    ``di`` falls back to the sender and ``dt`` to the arrival time; an invalid measure becomes
    null. All six are null unless the body is a strict JSON object with a string ``id`` and ``c``.
    """
    fallbacks = {"di": col("sender"), "dt": unix_millis("enqueued_at")}

    def repair(json_object: Column) -> Column:
        values = _extract_valid_fields(json_object)
        values |= {
            name: coalesce(values[name], fallback)
            for name, fallback in fallbacks.items()
        }
        message = struct([values[name].alias(name) for name in PAYLOAD])
        return when(values["id"].isNotNull() & values["c"].isNotNull(), message)

    message = let(strict_json.parse("body", PAYLOAD), repair)
    return arrivals.select("*", inline(array(message)))


def has_canonical_layout() -> Column:
    """Return whether ``body`` is a valid canonical message: four plain strings and two numbers."""
    return col("body").rlike(_CANONICAL_LAYOUT_PATTERN)


def is_valid() -> Column:
    """Return whether a decoded row is a valid message."""
    return col("reason").isNull()


def get_valid_messages(arrivals: DataFrame) -> DataFrame:
    """Return the valid arrivals, with ``body`` replaced by its decoded fields."""
    return decode(arrivals).filter(is_valid()).drop("body", "reason")


def arrival_lag_ms() -> Column:
    """Return the lag from device time to hub arrival; negative if the device clock is ahead."""
    return unix_millis("enqueued_at") - col("dt")


def deduplicate_arrivals(arrivals: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``arrival_id`` and the given columns, dropping duplicate records of a delivery."""
    return arrivals.select("arrival_id", *columns).distinct()


@cache
def _parse_non_canonical_body() -> Column:
    parsed = let(strict_json.parse("body", PAYLOAD), _message_from_json)
    return when(has_canonical_layout(), None).otherwise(parsed)


def _message_struct(values: dict[str, Column], reason: Column) -> Column:
    return struct(
        *(values[name].alias(name) for name in PAYLOAD), reason.alias("reason")
    )


@cache
def _message_from_parts(name: str) -> Column:
    """Build a message struct from a canonical body that has been split on quotes."""
    parts = col(name)

    def extract_number_text(index: int, delimiter: str) -> Column:
        return substr(substring_index(parts[index], delimiter, 1), lit(2))

    values = {
        "id": parts[3],
        "di": parts[7],
        "dt": parts[11].cast("long"),
        "c": parts[15],
        "m1": extract_number_text(18, ",").cast("long"),
        "m2": extract_number_text(20, "}").cast("double"),
    }
    return _message_struct(values, lit(None).cast("string"))


def _extract_valid_fields(json_object: Column) -> dict[str, Column]:
    """Extract the six fields of a parsed body, with null for any that fail validation."""
    raw = {name: strict_json.field(json_object, name) for name in PAYLOAD}
    dt_text = coalesce(
        strict_json.cast_raw_value(raw["dt"], STRING),
        strict_json.raw_number_text(raw["dt"]),
    )
    time_ms = dt_text.try_cast("long")
    return {
        "id": strict_json.cast_raw_value(raw["id"], STRING),
        "di": strict_json.cast_raw_value(raw["di"], STRING),
        "dt": when(dt_text.rlike(r"\A\d+\z") & (time_ms < YEAR_2100_MS), time_ms),
        "c": strict_json.cast_raw_value(raw["c"], STRING),
        "m1": strict_json.cast_raw_value(raw["m1"], INT).cast("long"),
        "m2": strict_json.cast_raw_value(raw["m2"], DOUBLE) + 0.0,
    }


def _message_from_json(json_object: Column) -> Column:
    def reject(reason: str) -> Column:
        return _message_struct(dict.fromkeys(PAYLOAD, lit(None)), lit(reason))

    def validate(message: Column) -> Column:
        is_null = {name: message[name].isNull() for name in PAYLOAD}
        invalid_m1, invalid_m2 = (
            is_null[name] & strict_json.field(json_object, name).isNotNull()
            for name in ("m1", "m2")
        )
        return (
            when(json_object.isNull(), reject("malformed"))
            .when(is_null["id"] | is_null["di"] | is_null["c"], reject("bad_key"))
            .when(is_null["dt"], reject("bad_time"))
            .when(invalid_m1 | invalid_m2, reject("bad_measure"))
            .otherwise(message)
        )

    return let(
        _message_struct(_extract_valid_fields(json_object), lit(None).cast("string")),
        validate,
    )
