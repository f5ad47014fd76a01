"""Aircraft movements, snapshots with details, streamed counts and airport joins."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.transforms import join_suffixed
from strata.plans import employees, flights, movements, streams, traffic
from strata.streaming.hourly_traffic import HOURLY_TRAFFIC_SQL, read_hourly_traffic, start_hourly_traffic
from strata.streaming.ingest import message_stream
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (movements.airport_movements, movements.AIRPORT_MOVEMENTS_SQL),
    (movements.hourly_snapshots_with_details, movements.HOURLY_SNAPSHOTS_WITH_DETAILS_SQL),
    (streams.hourly_traffic_by_country, HOURLY_TRAFFIC_SQL),
    (flights.flights_with_both_airports, flights.FLIGHTS_WITH_BOTH_AIRPORTS_SQL),
    (employees.employee_peer_headcount, employees.EMPLOYEE_PEER_HEADCOUNT_SQL),
    (employees.employees_restore_version, employees.EMPLOYEES_V3_SQL),
    (employees.employees_snapshot_refresh, employees.EMPLOYEES_V5_SQL),
])
def test_query_equals_its_reference(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_nearest_airport_across_the_date_line_and_the_poles(spark):
    rng = random.Random(1)

    def around(lat, lon):
        return max(-89.99, min(89.99, lat + rng.uniform(-0.6, 0.6))), (lon + rng.uniform(-1, 1) / max(0.01, math.cos(math.radians(lat))) + 180) % 360 - 180

    centres = [(0, 180), (70.2, -180), (89.8, 40), (-89.7, -100), (90, 0), (45, 10), (-60.5, 179.9), (84, 100)]
    airports = [(i, f"A{i}", *around(*rng.choice(centres))) for i in range(200)] + [(500, "twin", 45.0, 10.0), (499, "first twin", 45.0, 10.0)]
    places = [(i, *around(*rng.choice(centres))) for i in range(300)] + [(300, 45.0, 10.0), (301, 20.0, 20.0), (302, 0.0, 180.0), (303, 0.0, -180.0)]

    def distance(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    near = movements.nearest_airports(spark.createDataFrame(places, "place int, latitude double, longitude double"),
                                      spark.createDataFrame(airports, "id int, ident string, latitude_deg double, longitude_deg double"))
    found = {r.place: r.ident for r in near.collect()}
    expected = {}
    for place, lat, lon in places:
        away = min((round(distance(lat, lon, a, b), 9), i, ident) for i, ident, a, b in airports)
        expected[place] = away[2] if away[0] <= 50 else None
    assert found == expected and found[300] == "first twin" and found[301] is None


def test_few_airports_are_compared_where_they_lie_close(spark, monkeypatch):
    compared = []
    search = movements._nearest_within

    def counted(places, spots, radius_km):
        compared.append((radius_km, places.count()))
        return search(places, spots, radius_km)

    monkeypatch.setattr(movements, "_nearest_within", counted)
    grid = spark.range(2500).select("id", F.col("id").cast("string").alias("ident"), (F.floor(F.col("id") / 50) / 100.0).cast("double").alias("latitude_deg"), (F.col("id") % 50 / 100.0).alias("longitude_deg"))
    places = spark.range(400).select((F.col("id") / 1000.0).alias("latitude"), F.lit(0.2).alias("longitude"))
    near = movements.nearest_airports(places, grid)
    assert near.where("distance_km < 1").count() == 400
    assert compared[-1] == (movements.AIRPORT_RADIUS_KM, 0)  # all found theirs in a closer search


def test_a_body_is_parsed_once_however_many_fields_are_tested(spark, small):
    states = traffic.parse_typed(spark.read.parquet(f"{small}/state_messages.parquet"), ["icao24", "time_position", "on_ground"], keep=[])
    plan = states.dropna()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_counts_go_on_after_a_restart(spark, odd, tmp_path):
    messages = spark.read.parquet(f"{odd}/state_messages.parquet")
    parts = messages.withColumn("part", F.pmod(F.xxhash64("offset"), F.lit(4)))
    for part in range(4):  # late messages arrive in every instalment
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_hourly_traffic(message_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out").awaitTermination()
    assert_same_rows(read_hourly_traffic(spark, f"{tmp_path}/out"), odd, HOURLY_TRAFFIC_SQL)


def test_null_keys_match_only_on_request(spark):
    left, right = spark.createDataFrame([(1, None), (2, "a")], "n int, k string"), spark.createDataFrame([(None, 7), ("a", 8)], "k string, n int")
    assert join_suffixed(left, right, {"k": "k"}, "_r").columns == ["n", "k", "k_r", "n_r"]
    assert {tuple(r) for r in join_suffixed(left, right, {"k": "k"}, "_r").collect()} == {(2, "a", "a", 8)}
    assert {tuple(r) for r in join_suffixed(left, right, {"k": "k"}, "_r", null_safe=True).collect()} == {(2, "a", "a", 8), (1, None, None, 7)}
