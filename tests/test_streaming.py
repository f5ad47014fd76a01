"""Streams: ingest, restart, daily views, batch history, publishing and live snapshots."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.times import utc_date
from strata.operators.versioning import VersionedTable
from strata.plans import streams, traffic
from strata.session import fresh_folder
from strata.streaming.ingest import (DAILY_COUNTS_SQL, INGESTED_MESSAGES_SQL, MESSAGE_COUNT_SQL,
                                     decode_messages, message_stream, read_sink, run_ingest,
                                     start_batch_history, table_growth)
from strata.streaming.latest import merge_latest
from tests.conftest import assert_same_rows, rows_of_spark


def test_ingest_matches_input(spark, odd):
    assert_same_rows(streams.state_message_ingest(spark, odd), odd, INGESTED_MESSAGES_SQL)


def test_daily_tables(spark, small):
    days = streams.state_messages_daily_tables(spark, small)
    assert_same_rows(days, small, DAILY_COUNTS_SQL)
    first = days.orderBy("day_stamp").first()
    assert spark.table(f"state_messages_{first.day_stamp}").count() == first.row_count


def test_counts_and_direct_read(spark, small):
    assert_same_rows(streams.live_message_count(spark, small), small, MESSAGE_COUNT_SQL)
    assert_same_rows(streams.message_files_direct_read(spark, small), small, MESSAGE_COUNT_SQL)


def test_restart_with_no_new_files_adds_nothing(spark, small):
    sink = fresh_folder(spark, "bronze")
    run_ingest(spark, small, sink, "state_messages.parquet")
    first = read_sink(spark, sink).count()
    run_ingest(spark, small, sink, "state_messages.parquet")
    assert read_sink(spark, sink).count() == first


def test_batch_history_records_each_batch_once(spark, small):
    root = fresh_folder(spark, "versions")
    table = VersionedTable(spark, root)
    query = start_batch_history(message_stream(spark, small, "state_messages.parquet"), table,
                                f"{root}/_checkpoint")
    query.awaitTermination()
    history = table.history().collect()
    assert len(history) >= 1 and history[0].run_id.endswith("/batch-0")
    # A replayed batch with the same id changes nothing.
    table.append(table.read().limit(5), run_id=history[0].run_id)
    assert len(table.history().collect()) == len(history)
    # A second stream numbers its batches from 0 as well, and all its rows count.
    rows = table.read().count()
    start_batch_history(message_stream(spark, small, "state_messages.parquet"), table, f"{root}/_second").awaitTermination()
    assert table.read().count() == 2 * rows


def test_days_stay_readable_in_later_sessions(spark, small, tmp_path):
    messages = spark.read.parquet(f"{small}/state_messages.parquet")
    days = [dt.date(2025, 9, 3), dt.date(2025, 9, 4)]

    def deliver(day):
        messages.where(utc_date("enqueuedTime") == F.lit(day)).write.mode("append").parquet(f"{tmp_path}/incoming")

    (tmp_path / "incoming").mkdir()
    spark.sql(f"CREATE DATABASE stored_days LOCATION '{tmp_path}/stored_days.db'")
    try:
        grown = table_growth(spark, f"{tmp_path}/incoming", f"{tmp_path}/sink", days, deliver, "stored_days").orderBy("ingest_day").collect()
        assert grown[1].total_rows == grown[0].day_rows + grown[1].day_rows > grown[0].total_rows > 0
        later = spark.newSession()
        for row in grown:
            assert later.table(f"stored_days.state_messages_{row.ingest_day:%Y%m%d}").count() == row.day_rows
    finally:
        spark.sql("DROP DATABASE stored_days CASCADE")


def test_growth_reads_each_stored_row_once(spark, tmp_path, monkeypatch):
    # Made up for the test: early and late messages, one without a time, a repeated one, and a day that brings nothing.
    first, second, third = (dt.date(2025, 9, n) for n in (1, 2, 3))
    arrivals = {first: ["2025-09-01 08:00:00", "2025-09-01 08:00:00", "2025-09-02 00:30:00"], second: [],
                third: ["2025-09-01 23:00:00", None, "2025-09-03 07:00:00"]}
    folder = tmp_path / "a b"
    (folder / "incoming").mkdir(parents=True)

    def deliver(day):
        if arrivals[day]:
            rows = spark.createDataFrame([(bytearray(b"[]"), t) for t in arrivals[day]], "body binary, t string")
            rows.select("body", F.to_timestamp("t").alias("enqueuedTime")).write.mode("append").parquet(f"{folder}/incoming")

    frame, rows_read = type(spark.range(0)), []

    def collect(self, collect=frame.collect):
        found = collect(self)
        leaves = self._jdf.queryExecution().executedPlan().collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                rows_read.append(leaf.metrics().apply("numOutputRows").value())
        return found

    monkeypatch.setattr(frame, "collect", collect)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan hides its scans
    spark.sql(f"CREATE DATABASE growing_days LOCATION '{tmp_path}/growing_days.db'")
    try:
        grown = table_growth(spark, f"{folder}/incoming", f"{folder}/sink", arrivals, deliver, "growing_days").orderBy("ingest_day").collect()
    finally:
        spark.sql("DROP DATABASE growing_days CASCADE")
        spark.conf.unset("spark.sql.adaptive.enabled")
    early = dt.datetime(2025, 9, 2, 0, 30)
    assert [tuple(r) for r in grown] == [(first, 2, 3, early), (second, 1, 3, early), (third, 1, 6, dt.datetime(2025, 9, 3, 7))]
    assert sum(rows_read) == 6


def test_a_stream_goes_on_after_compaction(spark, small, tmp_path):
    messages = spark.read.parquet(f"{small}/state_messages.parquet")
    table = VersionedTable(spark, f"{tmp_path}/table")

    def arrive(rows):
        rows.write.mode("append").parquet(f"{tmp_path}/incoming")
        start_batch_history(message_stream(spark, f"{tmp_path}/incoming"), table, f"{tmp_path}/checkpoint", partition_by=["ingest_day"]).awaitTermination()

    arrive(messages)
    arrive(messages)
    reader = table.read()
    table.compact()
    assert reader.count() == 2 * messages.count()  # still reads the old files
    arrive(messages)
    assert table.read().count() == 3 * messages.count()
    assert table.read().exceptAll(decode_messages(messages.union(messages).union(messages))).count() == 0


def test_publish_stream_splits_messages_and_rejects(spark, odd):
    root = fresh_folder(spark, "published")
    from strata.streaming.publish import run_publish
    run_publish(spark, odd, f"{root}/messages", f"{root}/rejects", "api_responses.parquet")
    messages = spark.read.parquet(f"{root}/messages")
    unnested = traffic.api_states_unnest(spark, odd)
    assert messages.count() == unnested.count()
    decoded = messages.select("response_id", "position",
                              F.to_json(F.parse_json(F.decode("body", "UTF-8"))).alias("s"))
    expected = unnested.select("response_id", "position", F.to_json(F.parse_json("state")).alias("s"))
    assert decoded.exceptAll(expected).count() == 0
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.where(F.col("status_code") == 200).where(F.col("reason") != "invalid_json").count() == 0
    # Running again on the same checkpoints repeats nothing.
    run_publish(spark, odd, f"{root}/messages", f"{root}/rejects", "api_responses.parquet")
    assert spark.read.parquet(f"{root}/messages").count() == messages.count()


def test_latest_stream_matches_batch(spark, odd):
    assert_same_rows(streams.latest_position_stream(spark, odd), odd, traffic.LATEST_POSITION_ALL_TIME_SQL)


def test_latest_merge_ignores_late_and_replayed(spark):
    # Made up for the test: a newer row, then a late older one, then a replay.
    table = VersionedTable(spark, fresh_folder(spark, "latest"))

    def batch(rows):
        return (spark.createDataFrame(rows, "callsign string, t string, longitude double, latitude double")
                .select("callsign", F.to_timestamp("t").alias("time_position"), "longitude", "latitude"))
    merge_latest(table, batch([("A", "2025-09-01 10:00:00", 1.0, 1.0)]), "s/0")
    merge_latest(table, batch([("A", "2025-09-01 09:00:00", 2.0, 2.0)]), "s/1")
    merge_latest(table, batch([("A", "2025-09-01 10:00:00", 3.0, 3.0)]), "s/2")
    merge_latest(table, batch([("A", "2025-09-01 10:00:00", 3.0, 3.0)]), "s/2")
    assert sorted(r.longitude for r in table.read().collect()) == [1.0, 3.0]


def test_traffic_job_matches_latest(spark, odd):
    assert_same_rows(streams.traffic_stream_to_snapshot(spark, odd), odd, traffic.LATEST_POSITION_SQL)


@pytest.mark.parametrize("job", [
    streams.hourly_traffic_by_country,
    streams.latest_position_stream,
    streams.message_files_direct_read,
    streams.state_message_ingest,
    streams.state_messages_daily_tables,
    streams.state_publish_stream,
    streams.traffic_stream_to_snapshot,
])
def test_a_table_of_several_files_is_streamed_whole(spark, small, tmp_path, job):
    for table in ("state_messages", "api_responses"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    whole = Counter(rows_of_spark(job(spark, small)))
    assert whole and Counter(rows_of_spark(job(spark, str(tmp_path)))) == whole
