"""The flight tiers against plain SQL over the inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import flights
from strata.plans.tiers import Tiers
from strata.session import fresh_folder
from tests.conftest import assert_same_rows, rows_of_sql

GOLD_QUERIES = [
    (flights.silver_flights, flights.SILVER_FLIGHTS_SQL),
    (flights.gold_flights, flights.GOLD_FLIGHTS_SQL),
    (flights.flights_bronze_to_gold, flights.GOLD_FLIGHTS_SQL),
    (flights.gold_shortcut_view, flights.GOLD_SHORTCUT_SQL),
    (flights.gold_partition_layout, flights.GOLD_PARTITION_LAYOUT_SQL),
    (flights.route_flight_counts, flights.ROUTE_FLIGHT_COUNTS_SQL),
    (flights.gold_external_table_count, flights.GOLD_EXTERNAL_COUNT_SQL),
    (flights.drop_external_table_keeps_data, flights.ROWS_AFTER_DROP_SQL),
    (flights.flight_join_coverage, flights.FLIGHT_JOIN_COVERAGE_SQL),
    (flights.airports_fill_missing, flights.AIRPORTS_FILL_MISSING_SQL),
    (flights.route_delay_summary, flights.ROUTE_DELAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", GOLD_QUERIES, ids=[q.__name__ for q, _ in GOLD_QUERIES])
def test_flight_queries_match_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_silver_keeps_duplicates_and_case_pairs(spark):
    # Made up for the test: an airport code present in two cases, a repeated
    # flight, a trailing space, a null key and an unmatched code.
    flights_df = spark.createDataFrame(
        [("01010004", 1, 10, "abc", "x"), ("01010004", 1, 10, "abc", "x"),
         ("01010005", 2, 20, "ABC ", "y"), ("01010006", None, 30, None, "z"),
         ("01010007", 3, 40, "nope", "w")],
        "date string, delay int, distance int, origin string, destination string")
    airports_df = spark.createDataFrame(
        [(1, "abc", "A", None, ""), (2, "ABC", "B", "G2", None), (3, None, "C", None, None)],
        "id bigint, ident string, name string, gps_code string, iata_code string"
    ).withColumns({"local_code": F.lit(None).cast("string"), "home_link": F.lit(None).cast("string")})
    out = flights.join_flights_to_airports(flights_df, airports_df).collect()
    assert len(out) == 4
    assert {r.origin for r in out} == {"ABC"}
    assert sorted(r.origin_name for r in out) == ["A", "A", "B", "B"]
    by_id = {r.id: r for r in out}
    assert by_id[1].gps_code == "No Data" and by_id[1].iata_code == ""
    assert by_id[2].gps_code == "G2" and by_id[2].iata_code == "No Data"


def test_bronze_landing_keeps_text(spark, odd):
    landed = flights.bronze_raw_landing(spark, odd)
    assert landed.columns == ["date", "delay", "distance", "origin", "destination", "source_file"]
    sql = ("SELECT date, CAST(delay AS VARCHAR), CAST(distance AS VARCHAR), origin, destination "
           "FROM departure_delays")
    got = sorted(map(tuple, landed.drop("source_file").collect()), key=repr)
    assert got == sorted(rows_of_sql(odd, sql), key=repr)
    assert landed.where(F.col("source_file").isNull()).count() == 0


def test_describe_silver_types(spark, small):
    types = {r.col_name: r.data_type for r in flights.describe_silver_flights(spark, small).collect()}
    assert types["date"] == "string" and types["delay"] == "int" and types["id"] == "bigint"
    assert types["origin_name"] == "string" and "name" not in types
    assert types["latitude_deg"] == "double" and types["elevation_ft"] == "int"
    assert len(types) == 23


def test_gold_external_partitions_and_no_copy(spark, small):
    tiers = Tiers.create(spark, fresh_folder(spark, "flights"))
    gold, external = flights.build_gold(spark, small, tiers)
    from strata.sources.files import table_location
    assert table_location(spark, gold) == table_location(spark, external)
    origins = spark.table(gold).select("origin").distinct().count()
    assert spark.sql(f"SHOW PARTITIONS {external}").count() == origins
    assert spark.table(external).count() == spark.table(gold).count()


def test_silver_plan_broadcasts_airports(spark, small, capsys):
    from strata.sources.tables import read_table
    joined = flights.join_flights_to_airports(read_table(spark, small, "departure_delays"),
                                              read_table(spark, small, "airports"))
    joined.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_a_hub_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(flights, "GOLD_TASK_ROWS", 1000)
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 9, "HUB").otherwise(F.col("id").cast("string")).alias("origin"), "id")
    per_task = flights.by_origin(rows).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 4000


@pytest.mark.parametrize("job, sql", [
    (flights.drop_external_table_keeps_data, flights.ROWS_AFTER_DROP_SQL),
    (flights.flights_bronze_to_gold, flights.GOLD_FLIGHTS_SQL),
    (flights.gold_external_table_count, flights.GOLD_EXTERNAL_COUNT_SQL),
    (flights.gold_flights, flights.GOLD_FLIGHTS_SQL),
    (flights.gold_partition_layout, flights.GOLD_PARTITION_LAYOUT_SQL),
    (flights.route_flight_counts, flights.ROUTE_FLIGHT_COUNTS_SQL),
])
def test_gold_is_whole_when_many_tasks_write_it(spark, odd, monkeypatch, job, sql):
    monkeypatch.setattr(flights, "GOLD_TASK_ROWS", 100)
    assert_same_rows(job(spark, odd), odd, sql)
