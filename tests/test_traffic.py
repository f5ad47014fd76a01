"""Message parsing, positions and snapshots against plain SQL and brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.state import STATE_FIELDS, STATE_TYPES, body_text, state_elements, state_text_columns, state_typed_columns
from strata.plans import traffic
from strata.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of_spark

TRAFFIC_QUERIES = [
    (traffic.parse_state_typed, traffic.PARSED_STATES_SQL),
    (traffic.message_parse_rejects, traffic.PARSE_REJECTS_SQL),
    (traffic.parse_state_text, traffic.PARSE_TEXT_SQL),
    (traffic.messages_by_last_contact, traffic.MESSAGES_BY_LAST_CONTACT_SQL),
    (traffic.aircraft_track, traffic.AIRCRAFT_TRACK_SQL),
    (traffic.callsign_last_seen, traffic.CALLSIGN_LAST_SEEN_SQL),
    (traffic.positions_recent_window, traffic.RECENT_POSITIONS_SQL),
    (traffic.positions_in_bounding_box, traffic.POSITIONS_IN_BOX_SQL),
    (traffic.latest_position, traffic.LATEST_POSITION_SQL),
    (traffic.hourly_snapshot_append, traffic.HOURLY_SNAPSHOTS_SQL),
    (traffic.newest_messages_top100, traffic.NEWEST_MESSAGES_SQL),
    (traffic.state_message_dedup, traffic.FIRST_DELIVERIES_SQL),
]


@pytest.mark.parametrize("query,sql", TRAFFIC_QUERIES, ids=[q.__name__ for q, _ in TRAFFIC_QUERIES])
def test_traffic_queries_match_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_track_is_newest_first(spark, small):
    times = [r.time_position for r in traffic.aircraft_track(spark, small).collect()]
    known = [t for t in times if t is not None]
    assert known == sorted(known, reverse=True)
    assert times[len(known):] == [None] * (len(times) - len(known))


# Made up for the test: bodies with an embedded ", ", a sensor list, JSON nulls,
# wrong types, a short array, a truncated body, an object and trailing junk.
BODIES = [
    '["abc", "QX1  ", "North, Rep", 1756684890, 1756684891, -1.5, 2, null, false, 1, 2, 3, [1, 2], 4, "0421", false, 0]',
    '["abc", 7, "N", "1756684890", 1756684891, "x", true, 1, "false", 1, 2, 3, null, 4, 421, 0, 1.5]',
    '["abc", "   ", "N", null, 1756684891]',
    '["abc", "QX1", "N", 17566',
    '{"a": 1}',
    '[1, 2] junk',
]


def _bodies(spark):
    return spark.createDataFrame([(b.encode(),) for b in BODIES], "body binary")


def test_typed_parse_edge_cases(spark):
    df = _bodies(spark).select(state_elements(F.decode("body", "UTF-8")).alias("e"))
    rows = df.select(*state_typed_columns(F.col("e"))).collect()
    first, wrong, short, truncated, obj, junk = rows
    assert first.origin_country == "North, Rep" and first.callsign == "QX1"
    assert first.sensors == [1, 2] and first.squawk == "0421" and first.baro_altitude is None
    assert first.latitude == 2.0 and first.position_source == 0
    assert wrong.callsign is None and wrong.time_position is None and wrong.longitude is None
    assert wrong.on_ground is None and wrong.squawk is None and wrong.spi is None
    assert wrong.position_source is None and wrong.baro_altitude == 1.0
    assert short.callsign == "" and short.time_position is None and short.position_source is None
    for r in (truncated, obj, junk):
        assert all(getattr(r, f) is None for f in STATE_FIELDS)


def test_text_parse_keeps_the_old_quirks(spark):
    rows = _bodies(spark).select(*state_text_columns(F.decode("body", "UTF-8"))).collect()
    first = rows[0]
    # "Rep" is not an integer, so the shifted time reads null.
    assert first.origin_country == "North" and first.time_position is None
    assert first.last_contact == "2025-09-01 00:01:30" and first.baro_altitude == "2"
    assert first.geo_altitude == "[1" and first.position_source == "0421"
    assert rows[2].callsign == "" and rows[2].time_position is None
    assert rows[4].icao24 == "{a: 1}" and rows[4].callsign is None


def test_latest_keeps_ties_and_respects_cutoff(spark):
    # Made up for the test: two rows tied at one callsign's latest time, a row
    # exactly at the cutoff, one a second before it, one after as_of.
    rows = [("A", "2025-09-28 23:30:00", 1.0), ("A", "2025-09-28 23:30:00", 2.0),
            ("A", "2025-09-28 23:10:00", 3.0), ("B", "2025-09-28 23:00:00", 4.0),
            ("C", "2025-09-28 22:59:59", 5.0), ("D", "2025-09-29 01:00:00", 6.0),
            (None, "2025-09-28 23:50:00", 7.0)]
    df = (spark.createDataFrame(rows, "callsign string, t string, longitude double")
          .select("callsign", F.to_timestamp("t").alias("time_position"), "longitude",
                  F.lit(0.0).alias("latitude")))
    from strata.operators.positions import latest_positions
    from strata.functions.times import utc_timestamp
    out = latest_positions(df, utc_timestamp("2025-09-29 00:00:00")).collect()
    assert Counter(r.callsign for r in out) == {"A": 2, "B": 1, "D": 1}
    assert {r.longitude for r in out if r.callsign == "A"} == {1.0, 2.0}


def test_latest_plan_limits_before_shuffle(spark, small, capsys):
    traffic.latest_position(spark, small).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "PythonUDF" not in plan


def test_json_encode_round_trips(spark, odd):
    encoded = traffic.state_json_encode(spark, odd)
    back = encoded.select("partition", "sequenceNumber",
                          *state_typed_columns(state_elements("body_json")))
    original = traffic.parse_typed(read_table(spark, odd, "state_messages"),
                                   keep=["partition", "sequenceNumber"])
    wellformed = read_table(spark, odd, "state_messages").select(
        "partition", "sequenceNumber",
        state_elements(F.decode("body", "UTF-8")).alias("e")).where(F.size("e") == 17)
    expected = original.join(wellformed.select("partition", "sequenceNumber").distinct(),
                             ["partition", "sequenceNumber"])
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(expected))
    assert encoded.where(F.col("body_json").contains(", ")).where(
        ~F.col("body_json").rlike('"[^"]*, [^"]*"')).count() == 0


def test_encoding_parses_once_in_code_that_java_compiles(spark, small, capsys):
    encoded = traffic.state_json_encode(spark, small)
    encoded.explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parseJson") == 1
    encoded.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # Java interprets longer methods


def test_each_field_type_takes_only_its_json_type(spark):
    # Made up for the test: every JSON type, and numbers at the limits of each Spark type.
    texts = ["1", "1.0", "1e999", "12345678901234567890", "0.12345678901234567", "9223372036854775807", "3000000000", "253402300800",
             '"1.5"', '""', "true", "null", "{}", "[]", "[1, null]", "[1.0]", "[3000000000]", '["1"]']
    kinds = ["string", "boolean", "double", "int", "timestamp", "array<int>"]
    fields = [next(f for f in STATE_FIELDS if STATE_TYPES[f] == kind and f != "callsign") for kind in kinds]
    bodies = [(json.dumps([None] * 17).replace("null", text),) for text in texts]
    rows = spark.createDataFrame(bodies, "t string").select(*state_typed_columns(state_elements("t"), fields)).collect()
    found = {text: {kind: value for kind, value in zip(kinds, row) if value is not None} for text, row in zip(texts, rows)}
    at = dt.datetime(1970, 1, 1, 0, 0, 1)
    assert found == {
        "1": {"double": 1.0, "int": 1, "timestamp": at}, "1.0": {"double": 1.0}, "1e999": {"double": math.inf},
        "12345678901234567890": {"double": 12345678901234567890.0}, "0.12345678901234567": {"double": 0.12345678901234567},
        "9223372036854775807": {"double": 2.0 ** 63}, "3000000000": {"double": 3e9, "timestamp": dt.datetime(2065, 1, 24, 5, 20)},
        "253402300800": {"double": 253402300800.0}, '"1.5"': {"string": "1.5"}, '""': {"string": ""}, "true": {"boolean": True},
        "null": {}, "{}": {}, "[]": {"array<int>": []}, "[1, null]": {"array<int>": [1, None]}, "[1.0]": {}, "[3000000000]": {"array<int>": [None]}, '["1"]': {},
    }


def test_api_unnest_matches_python(spark, odd):
    got = Counter(rows_of_spark(traffic.api_states_unnest(spark, odd).select(
        "response_id", "position", "icao24", "time_position")))
    want = Counter()
    for r in read_table(spark, odd, "api_responses").collect():
        if r.status_code != 200:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for i, state in enumerate(doc.get("states") or []):
            icao = state[0] if len(state) > 0 and isinstance(state[0], str) else None
            t = state[3] if len(state) > 3 and isinstance(state[3], int) and not isinstance(state[3], bool) else None
            want[(r.response_id, i, icao, t)] += 1
    assert got == want


def _messages(spark, bodies):
    return spark.createDataFrame([(bytearray(b),) for b in bodies], "body binary")


def test_bad_values_give_null_and_stop_nothing(spark):
    # Made up for the test: a body cut inside a character, a time in microseconds, mixed sensors.
    good = ['"a"', '"c"', '"x"', "1", "1", "1.5", "2.5", "0", "false", "0", "0", "0", "[7, 1]", "0", '"1"', "false", "0"]
    late = [*good[:3], "1756684800000000", *good[4:12], '["7", true, 1.5]', *good[13:]]
    bodies = ['["é'.encode()[:-1], f"[{', '.join(good)}]".encode(), f"[{', '.join(late)}]".encode()]
    rows = _messages(spark, bodies).select(*state_typed_columns(state_elements(body_text("body")))).collect()
    assert [(r.icao24, r.time_position is None, r.sensors) for r in rows] == [(None, True, None), ("a", False, [7, 1]), ("a", True, None)]
    texts = _messages(spark, bodies).select(*state_text_columns(body_text("body"))).collect()
    assert texts[2].time_position is None and texts[1].time_position == "1970-01-01 00:00:01"


def test_aircraft_with_one_callsign_stay_apart(spark, small, odd):
    found = traffic.latest_position_by_icao24(spark, odd)
    expected = f"""
        SELECT icao24, callsign, time_position, longitude, latitude, CAST(timezone('UTC', time_position) AS DATE) AS date_position
        FROM ({traffic.PARSED_STATES_SQL}) p WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY icao24 ORDER BY time_position DESC) = 1"""
    assert_same_rows(found, odd, expected)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_cutoff_is_the_same_in_every_session_zone(spark, odd, zone):
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert_same_rows(traffic.latest_position(spark, odd).select("callsign", "longitude", "latitude"), odd,
                         f"SELECT callsign, longitude, latitude FROM ({traffic.LATEST_POSITION_SQL}) q")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
