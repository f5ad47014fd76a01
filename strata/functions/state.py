"""Aircraft state messages: one JSON array of 17 positional values per body.

Two parsers are offered:

* ``state_text_columns`` reproduces the original text-splitting job: strip
  the outer brackets, split at ", ", drop double quotes. Every field stays
  text, JSON ``null`` becomes the text ``null``, and a ", " inside a value
  (a country such as "Korvenia, Republic of", or a sensor list) shifts every
  later field. It exists for compatibility with reports built on it.
* ``state_typed_columns`` reads the body as JSON (Spark's variant type) and
  checks each element's JSON type, so embedded commas never shift fields and
  a wrongly typed, missing or null value gives a SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.times import col_of, epoch_to_timestamp, epoch_to_utc_text

# The 17 positional fields of an aircraft state vector, in wire order.
STATE_FIELDS = [
    "icao24", "callsign", "origin_country", "time_position", "last_contact",
    "longitude", "latitude", "baro_altitude", "on_ground", "velocity",
    "true_track", "vertical_rate", "sensors", "geo_altitude", "squawk",
    "spi", "position_source",
]

# Spark type of each field after the typed parse.
STATE_TYPES = {
    "icao24": "string", "callsign": "string", "origin_country": "string",
    "time_position": "timestamp", "last_contact": "timestamp",
    "longitude": "double", "latitude": "double", "baro_altitude": "double",
    "on_ground": "boolean", "velocity": "double", "true_track": "double",
    "vertical_rate": "double", "sensors": "array<int>", "geo_altitude": "double",
    "squawk": "string", "spi": "boolean", "position_source": "int",
}

# Broker envelope of one message, as delivered.
ENVELOPE_SCHEMA = (
    "body binary, partition string, offset string, sequenceNumber bigint, "
    "enqueuedTime timestamp, partitionKey string"
)


def body_text(body: Column | str = "body") -> Column:
    """A binary message body as text. Malformed UTF-8 does not fail here; such a body parses to nulls."""
    return col_of(body).cast("string")


# ---------------------------------------------------------------- text parse

def state_text_columns(text: Column | str) -> list[Column]:
    """The 17 fields as text, split exactly as the original job did."""
    opened = F.when(F.startswith(col_of(text), F.lit("[")), F.substr(col_of(text), F.lit(2))).otherwise(col_of(text))
    inner = F.when(F.endswith(opened, F.lit("]")), F.left(opened, F.length(opened) - 1)).otherwise(opened)
    pieces = F.split(inner, ", ")
    cols = []
    for i, name in enumerate(STATE_FIELDS):
        field = F.regexp_replace(F.get(pieces, i), '"', "")
        if name == "callsign":
            field = F.trim(field)
        elif name in ("time_position", "last_contact"):
            field = epoch_to_utc_text(field.try_cast("bigint"))
        cols.append(field.alias(name))
    return cols


# --------------------------------------------------------------- typed parse

def state_elements(text: Column | str) -> Column:
    """The body's JSON array as ``array<variant>``; null unless it is a JSON array."""
    return F.try_variant_get(F.try_parse_json(col_of(text)), "$", "array<variant>")


def _typed(element: Column, spark_type: str) -> Column:
    """The element as ``spark_type``; null unless its JSON type fits.

    Kept to few steps per field: Java leaves a method of more than 8,000 bytes
    uncompiled, and Spark puts the code of all 17 fields into one.
    """
    kind = F.schema_of_variant(element)  # of a JSON number: BIGINT, DECIMAL(p,s) or DOUBLE
    if spark_type in ("string", "boolean"):
        return F.when(kind == spark_type.upper(), element.cast(spark_type))
    if spark_type == "double":  # texts and booleans would cast too; objects and arrays do not
        return F.when(kind.isin("STRING", "BOOLEAN"), None).otherwise(element.try_cast("double"))
    if spark_type in ("int", "bigint"):
        return F.when(kind == "BIGINT", element.try_cast(spark_type))
    if spark_type == "timestamp":
        return epoch_to_timestamp(element.try_cast("bigint"), where=kind == "BIGINT")
    if spark_type.startswith("array"):
        return F.when(kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), element.try_cast(spark_type))
    raise ValueError(f"unsupported state field type {spark_type}")


def state_field(elements: Column, name: str) -> Column:
    """One typed field taken from ``state_elements`` by its position."""
    element = F.get(elements, STATE_FIELDS.index(name))
    value = _typed(element, STATE_TYPES[name])
    if name == "callsign":
        value = F.trim(value)
    return value.alias(name)


def state_typed_columns(elements: Column, fields: list[str] | None = None) -> list[Column]:
    """Typed columns for ``fields`` (all 17 by default) from ``state_elements``."""
    return [state_field(elements, name) for name in (fields or STATE_FIELDS)]


def is_well_formed(elements: Column) -> Column:
    """True when the body was a JSON array of exactly 17 values."""
    return F.coalesce(F.size(elements) == F.lit(len(STATE_FIELDS)), F.lit(False))


# -------------------------------------------------------------------- encode

def state_json(columns: dict[str, Column] | None = None) -> Column:
    """Encode typed state columns as a positional JSON array text.

    Times are written as integer epoch seconds and nulls as ``null``; the
    output has no space after commas. Reading it back with
    ``state_typed_columns`` gives the same 17 values.
    """
    columns = columns or {name: F.col(name) for name in STATE_FIELDS}
    values = []
    for name in STATE_FIELDS:
        value = columns[name]
        if STATE_TYPES[name] == "timestamp":
            value = F.unix_seconds(value)
        values.append(value.cast("variant"))
    return F.to_json(F.array(*values))
