"""Aircraft traffic from state messages: parse, quarantine, positions, snapshots.

Bodies are parsed once per row with Spark's JSON variant functions; queries
that need only a few fields compute only those. Latest-position queries
rank within each callsign, which Spark plans with a partial group limit
before the shuffle, so the busiest aircraft never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.state import (STATE_FIELDS, body_text, is_well_formed, state_elements,
                                    state_json, state_text_columns, state_typed_columns)
from strata.functions.times import utc_timestamp
from strata.operators.positions import (SNAPSHOT_LOOKBACK_SECONDS, filter_recent, in_box,
                                        last_seen, latest_positions, latest_rows, newest, track,
                                        with_date_position)
from strata.operators.versioning import VersionedTable
from strata.session import fresh_folder
from strata.sources.tables import read_table

POSITION_FIELDS = ["callsign", "time_position", "longitude", "latitude"]
ENVELOPE_KEEP = ["partition", "sequenceNumber", "enqueuedTime"]

# Moment the snapshot queries report on, and the callsign the track follows.
DEFAULT_AS_OF = "2025-09-29 00:00:00"
DEFAULT_TRACK_CALLSIGN = "QXA7000"


def parse_text(messages: DataFrame) -> DataFrame:
    """The 17 fields as text, split the way the original job split them."""
    return messages.select(*state_text_columns(body_text("body")))


def parsed_elements(messages: DataFrame, keep: list[str], text: Column) -> DataFrame:
    """The columns in ``keep`` and the body's JSON array, parsed once per message, as ``_elements``."""
    # Exploding the one array keeps later filters behind it; Spark would else parse the body again for each field they test.
    return messages.select(*keep, F.explode(F.array(state_elements(text))).alias("_elements"))


def parse_typed(messages: DataFrame, fields: list[str] | None = None,
                keep: list[str] | None = None, text: Column | None = None) -> DataFrame:
    """Typed fields (all 17 by default) plus the envelope columns in ``keep``.

    ``text`` is the body as text; by default the binary ``body`` is decoded.
    """
    keep = ENVELOPE_KEEP if keep is None else keep
    text = body_text("body") if text is None else text
    return parsed_elements(messages, keep, text).select(*keep, *state_typed_columns(F.col("_elements"), fields))


def positions(messages: DataFrame) -> DataFrame:
    """Callsign, position time and coordinates of every message."""
    return parse_typed(messages, POSITION_FIELDS, keep=[])


def rejects(messages: DataFrame) -> DataFrame:
    """Messages whose body is not a JSON array of exactly 17 values."""
    checked = messages.select(*ENVELOPE_KEEP, body_text("body").alias("body"))
    return checked.where(~is_well_formed(state_elements("body")))


def write_parsed(messages: DataFrame, folder: str) -> tuple[str, str]:
    """Parse every message and write the silver table and its quarantine in one pass.

    One scan and one write: rows land under ``parse_status=parsed`` or
    ``parse_status=rejected``; rejected rows also keep their body text. The
    parsed table is every row (malformed ones with null fields); the
    quarantine is the rejected partition alone. Returns both paths.
    """
    with_text = messages.select(*ENVELOPE_KEEP, body_text("body").alias("_text"))
    with_elements = with_text.select("*", state_elements("_text").alias("_elements"))
    ok = is_well_formed(F.col("_elements"))
    out = with_elements.select(
        *ENVELOPE_KEEP, *state_typed_columns(F.col("_elements")),
        F.when(ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias("parse_status"),
        F.when(~ok, F.col("_text")).alias("body"))
    out.write.mode("overwrite").partitionBy("parse_status").parquet(folder)
    return folder, f"{folder}/parse_status=rejected"


def read_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(*ENVELOPE_KEEP, *STATE_FIELDS)


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.parquet(folder).where(F.col("parse_status") == "rejected")
            .select(*ENVELOPE_KEEP, "body"))


def encode_states(messages: DataFrame) -> DataFrame:
    """Well-formed messages re-encoded as compact positional JSON arrays."""
    elements = parsed_elements(messages, ["partition", "sequenceNumber"], body_text("body"))
    typed = elements.where(is_well_formed(F.col("_elements"))).select(
        "partition", "sequenceNumber", *state_typed_columns(F.col("_elements")))
    return typed.select("partition", "sequenceNumber", state_json().alias("body_json"))


def append_snapshot(table: VersionedTable, snapshot: DataFrame, run_id: str,
                    commit_time: dt.datetime | None = None) -> None:
    """Append one snapshot, partitioned by date; a recorded ``run_id`` makes a retry a no-op."""
    if not table.exists():
        table.create(snapshot, partition_by=["date_position"], run_id=run_id,
                     commit_time=commit_time, operation="WRITE")
    else:
        table.append(snapshot, run_id=run_id, commit_time=commit_time)


# ------------------------------------------------- API responses (polling)

def api_states(responses: DataFrame) -> DataFrame:
    """One row per element of ``states`` in each valid 200 response.

    The body must parse as a JSON object; missing, null or empty ``states``
    give nothing. Elements stay variants so they can be re-encoded exactly.
    """
    body = F.try_parse_json("body")
    ok = responses.where(F.col("status_code") == 200).select(
        "response_id", F.try_variant_get(body, "$.states", "array<variant>").alias("_states"))
    return (ok.select("response_id", F.posexplode("_states").alias("position", "_state"))
              .select("response_id", F.col("position").cast("int").alias("position"), "_state"))


def unnest_states(responses: DataFrame) -> DataFrame:
    """Response id, position, ``icao24``, position time and the element as JSON text."""
    states = api_states(responses)
    e0 = F.get(F.try_variant_get("_state", "$", "array<variant>"), 0)
    e3 = F.get(F.try_variant_get("_state", "$", "array<variant>"), 3)
    return states.select(
        "response_id", "position",
        F.when(F.schema_of_variant(e0) == "STRING", F.variant_get(e0, "$", "string")).alias("icao24"),
        F.when(F.schema_of_variant(e3).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
               F.try_variant_get(e3, "$", "bigint")).alias("time_position"),
        F.to_json("_state").alias("state"))


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Responses that yield nothing usable: another status, or a body that is not a JSON object."""
    kind = F.schema_of_variant(F.try_parse_json("body"))
    bad = (F.col("status_code") != 200) | kind.isNull() | ~kind.startswith("OBJECT")
    return responses.where(bad).select(
        "response_id", "status_code",
        F.when(F.col("status_code") != 200, F.lit("status")).otherwise(F.lit("invalid_json"))
         .alias("reason"))


# ---------------------------------------------------------------- queries

def _as_of(text: str = DEFAULT_AS_OF) -> Column:
    return utc_timestamp(text)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_messages")


def _stored_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions as a stored table: each body is parsed once, and filters on time or place reach the Parquet scan."""
    folder = fresh_folder(spark, "positions")
    positions(_messages(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def parse_state_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_text(_messages(spark, data_dir))


def parse_state_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the parsed silver table (with its quarantine) and reads it back."""
    folder, _ = write_parsed(_messages(spark, data_dir), fresh_folder(spark, "state_messages_parsed"))
    return read_parsed(spark, folder)


def message_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, _ = write_parsed(_messages(spark, data_dir), fresh_folder(spark, "state_messages_parsed"))
    return read_rejects(spark, folder)


def messages_by_last_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_typed(_messages(spark, data_dir),
                         ["icao24", "callsign", "time_position", "last_contact", "longitude", "latitude"],
                         keep=[])
    return parsed.orderBy(F.col("last_contact").desc_nulls_last())


def aircraft_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return track(_stored_positions(spark, data_dir), "callsign", DEFAULT_TRACK_CALLSIGN)


def callsign_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_seen(_stored_positions(spark, data_dir))


def positions_recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_recent(_stored_positions(spark, data_dir), "time_position", _as_of(),
                         SNAPSHOT_LOOKBACK_SECONDS)


def positions_in_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_box(_stored_positions(spark, data_dir))


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_positions(_stored_positions(spark, data_dir), _as_of())


def latest_position_by_icao24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message at its aircraft's latest position time, by transponder id; callsigns decide nothing."""
    parsed = parse_typed(_messages(spark, data_dir), ["icao24", "callsign", "time_position", "longitude", "latitude"], keep=[])
    known = parsed.where("icao24 is not null and time_position is not null")
    return with_date_position(latest_rows(known, "icao24", "time_position"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per body and partition: the one with the smallest sequence number, unchanged.

    Copies are reduced before the shuffle. The job changes nothing on its own output.
    """
    rest = [c for c in messages.columns if c not in ("partition", "body", "sequenceNumber")]
    first = F.min(F.struct("sequenceNumber", *rest)).alias("first")
    return messages.groupBy("partition", "body").agg(first).select("partition", "body", "first.*").select(*messages.columns)


def state_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages without the broker's re-deliveries."""
    return first_deliveries(_messages(spark, data_dir))


def hourly_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hourly snapshots appended, then the last run retried with its run id."""
    parsed_folder, _ = write_parsed(_messages(spark, data_dir), fresh_folder(spark, "state_messages_parsed"))
    parsed = read_parsed(spark, parsed_folder).select(*POSITION_FIELDS)
    table = VersionedTable(spark, fresh_folder(spark, "flight_traffic_hourly"))
    runs = ["2025-09-28 22:00:00", "2025-09-28 23:00:00", "2025-09-29 00:00:00"]
    for as_of in runs + runs[-1:]:
        append_snapshot(table, latest_positions(parsed, utc_timestamp(as_of)), run_id=f"snapshot-{as_of}")
    return table.read()


def newest_messages_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = _messages(spark, data_dir).withColumn("body", body_text("body"))
    top = newest(messages, "enqueuedTime", 100, tiebreak=["partition", "sequenceNumber"])
    return top.select("body", "partition", "offset", "sequenceNumber", "enqueuedTime", "partitionKey")


def state_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_states(_messages(spark, data_dir))


def api_states_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest_states(read_table(spark, data_dir, "api_responses"))


# ------------------------------------------------------------ reference SQL
# Plain SQL over the input tables (registered as views under their names)
# stating what each query returns; tests compare the queries with it.

_JSON_BODIES = """
WITH m AS (SELECT partition, sequenceNumber, enqueuedTime, decode(body) AS t FROM state_messages),
j AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'ARRAY' THEN CAST(t AS JSON) END AS js FROM m)
"""


def _string(i: int) -> str:
    return f"CASE WHEN json_type(js, '$[{i}]') = 'VARCHAR' THEN json_extract_string(js, '$[{i}]') END"


def _number(i: int) -> str:
    return (f"CASE WHEN json_type(js, '$[{i}]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(js, '$[{i}]') AS DOUBLE) END")


def _epoch(i: int) -> str:
    return (f"CASE WHEN json_type(js, '$[{i}]') IN ('UBIGINT', 'BIGINT') "
            f"THEN to_timestamp(CAST(json_extract(js, '$[{i}]') AS BIGINT)) END")


def _boolean(i: int) -> str:
    return f"CASE WHEN json_type(js, '$[{i}]') = 'BOOLEAN' THEN CAST(json_extract(js, '$[{i}]') AS BOOLEAN) END"


PARSED_STATES_SQL = _JSON_BODIES + f"""
SELECT partition, sequenceNumber, enqueuedTime,
       {_string(0)} AS icao24, trim({_string(1)}, ' ') AS callsign, {_string(2)} AS origin_country,
       {_epoch(3)} AS time_position, {_epoch(4)} AS last_contact,
       {_number(5)} AS longitude, {_number(6)} AS latitude, {_number(7)} AS baro_altitude,
       {_boolean(8)} AS on_ground, {_number(9)} AS velocity, {_number(10)} AS true_track,
       {_number(11)} AS vertical_rate,
       CASE WHEN json_type(js, '$[12]') = 'ARRAY' THEN CAST(json_extract(js, '$[12]') AS INTEGER[]) END AS sensors,
       {_number(13)} AS geo_altitude, {_string(14)} AS squawk, {_boolean(15)} AS spi,
       CASE WHEN json_type(js, '$[16]') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(js, '$[16]') AS INTEGER) END AS position_source
FROM j
"""

POSITIONS_SQL = f"SELECT callsign, time_position, longitude, latitude FROM ({PARSED_STATES_SQL}) p"

PARSE_REJECTS_SQL = """
SELECT partition, sequenceNumber, enqueuedTime, decode(body) AS body FROM state_messages
WHERE NOT CASE WHEN json_valid(decode(body)) AND json_type(decode(body)) = 'ARRAY'
               THEN json_array_length(decode(body)) = 17 ELSE false END
"""

MESSAGES_BY_LAST_CONTACT_SQL = f"""
SELECT icao24, callsign, time_position, last_contact, longitude, latitude FROM ({PARSED_STATES_SQL}) p
ORDER BY last_contact DESC NULLS LAST
"""

AIRCRAFT_TRACK_SQL = f"""
SELECT * FROM ({POSITIONS_SQL}) p WHERE callsign = '{DEFAULT_TRACK_CALLSIGN}'
ORDER BY time_position DESC NULLS LAST
"""

CALLSIGN_LAST_SEEN_SQL = f"""
SELECT callsign, max(time_position) AS last_time_position, count(*) AS messages
FROM ({POSITIONS_SQL}) p WHERE callsign IS NOT NULL GROUP BY callsign
"""

RECENT_POSITIONS_SQL = f"""
SELECT * FROM ({POSITIONS_SQL}) p WHERE time_position >= TIMESTAMPTZ '2025-09-28 23:00:00+00'
"""

POSITIONS_IN_BOX_SQL = f"""
SELECT * FROM ({POSITIONS_SQL}) p
WHERE latitude BETWEEN 24.396308 AND 49.384358 AND longitude BETWEEN -124.566009 AND -66.934570
"""


def latest_positions_sql(cutoff: str | None) -> str:
    """Each callsign's rows at its greatest time at or after ``cutoff`` (UTC text)."""
    where = "callsign IS NOT NULL AND time_position IS NOT NULL"
    if cutoff:
        where += f" AND time_position >= TIMESTAMPTZ '{cutoff}+00'"
    return f"""
SELECT r.callsign, r.time_position, r.longitude, r.latitude,
       CAST(timezone('UTC', r.time_position) AS DATE) AS date_position
FROM (SELECT * FROM ({POSITIONS_SQL}) p WHERE {where}) r
JOIN (SELECT callsign, max(time_position) AS latest FROM ({POSITIONS_SQL}) p WHERE {where} GROUP BY callsign) l
  ON r.callsign = l.callsign AND r.time_position = l.latest
"""


LATEST_POSITION_SQL = latest_positions_sql("2025-09-28 23:00:00")
LATEST_POSITION_ALL_TIME_SQL = latest_positions_sql(None)
HOURLY_SNAPSHOTS_SQL = " UNION ALL ".join(
    latest_positions_sql(c) for c in ("2025-09-28 21:00:00", "2025-09-28 22:00:00", "2025-09-28 23:00:00"))

NEWEST_MESSAGES_SQL = """
SELECT decode(body) AS body, partition, "offset", sequenceNumber, enqueuedTime, partitionKey
FROM state_messages ORDER BY enqueuedTime DESC, partition DESC, sequenceNumber DESC LIMIT 100
"""

PARSE_TEXT_SQL = """
WITH p AS (SELECT string_split(regexp_replace(decode(body), '(^\\[)|(\\]$)', '', 'g'), ', ') AS a
           FROM state_messages),
f AS (SELECT list_transform(a, lambda x: replace(x, '"', '')) AS a FROM p)
SELECT a[1] AS icao24, trim(a[2], ' ') AS callsign, a[3] AS origin_country,
       strftime(timezone('UTC', to_timestamp(TRY_CAST(a[4] AS BIGINT))), '%Y-%m-%d %H:%M:%S') AS time_position,
       strftime(timezone('UTC', to_timestamp(TRY_CAST(a[5] AS BIGINT))), '%Y-%m-%d %H:%M:%S') AS last_contact,
       a[6] AS longitude, a[7] AS latitude, a[8] AS baro_altitude, a[9] AS on_ground, a[10] AS velocity,
       a[11] AS true_track, a[12] AS vertical_rate, a[13] AS sensors, a[14] AS geo_altitude,
       a[15] AS squawk, a[16] AS spi, a[17] AS position_source
FROM f
"""

FIRST_DELIVERIES_SQL = """
SELECT DISTINCT * FROM state_messages
QUALIFY row_number() OVER (PARTITION BY partition, body ORDER BY sequenceNumber) = 1
"""
