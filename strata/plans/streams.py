"""Streaming jobs over the message and API-response inputs.

Each job streams from the input folder (selecting its file by name), writes
to sinks with checkpoints under a fresh folder of the shared root, stops
once everything available is processed, and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.state import state_elements, state_typed_columns
from strata.operators.positions import latest_positions
from strata.operators.versioning import VersionedTable
from strata.plans.traffic import (DEFAULT_AS_OF, ENVELOPE_KEEP, POSITION_FIELDS,
                                  append_snapshot)
from strata.functions.times import utc_timestamp
from strata.session import fresh_folder, run_token
from strata.streaming.hourly_traffic import read_hourly_traffic, start_hourly_traffic
from strata.streaming.ingest import (daily_views, live_counts, message_stream,
                                     read_sink, read_sink_files, run_ingest, start_batch_history,
                                     start_ingest, table_growth)
from strata.streaming.latest import start_latest_positions
from strata.streaming.publish import run_publish

MESSAGES_FILE = "state_messages.parquet"
RESPONSES_FILE = "api_responses.parquet"
BRONZE_SCHEMA = ("body string, partition string, offset string, sequenceNumber bigint, "
                 "enqueuedTime timestamp, partitionKey string, ingest_day date")


def ingest_folder(spark: SparkSession, source: str, pattern: str = MESSAGES_FILE) -> str:
    sink = fresh_folder(spark, "bronze_state_messages")
    run_ingest(spark, source, sink, pattern)
    return sink


def state_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into the bronze sink; one view per arrival day."""
    sink = ingest_folder(spark, data_dir)
    daily_views(spark, sink, "state_messages")
    return read_sink(spark, sink)


def state_messages_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_views(spark, ingest_folder(spark, data_dir), "state_messages")


def live_message_count(spark: SparkSession, data_dir: str, pattern: str = MESSAGES_FILE,
                       files_per_batch: int | None = None) -> DataFrame:
    """Counts taken while the stream fills the sink never fall; returns the final count."""
    sink = fresh_folder(spark, "bronze_state_messages")
    query = start_ingest(message_stream(spark, data_dir, pattern, files_per_batch), sink)
    counts = live_counts(spark, query, sink)
    if any(b < a for a, b in zip(counts, counts[1:])):
        raise RuntimeError(f"row counts decreased while streaming: {counts}")
    return read_sink(spark, sink).agg(F.count(F.lit(1)).alias("row_count"))


def message_files_direct_read(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = ingest_folder(spark, data_dir)
    return read_sink_files(spark, sink).agg(F.count(F.lit(1)).alias("row_count"))


def stream_batch_history(spark: SparkSession, data_dir: str, pattern: str = MESSAGES_FILE,
                         files_per_batch: int | None = None) -> DataFrame:
    """Each micro-batch as a version of the message table, with its batch id."""
    root = fresh_folder(spark, "state_messages_versions")
    table = VersionedTable(spark, root)
    query = start_batch_history(message_stream(spark, data_dir, pattern, files_per_batch), table,
                                f"{root}/_checkpoint")
    query.awaitTermination()
    return table.history().select("version", "timestamp", "operation", "run_id", "row_count")


def message_table_growth(spark: SparkSession, source: str, days: Iterable[dt.date], deliver: Callable[[dt.date], None]) -> DataFrame:
    """The growth of the message table while ``deliver`` brings its days one by one, each also stored in a new database."""
    root = fresh_folder(spark, "growing_messages")
    database = f"messages_{run_token()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/{database}.db'")
    return table_growth(spark, source, f"{root}/bronze", days, deliver, database)


def files_per_day(table: VersionedTable, column: str) -> DataFrame:
    """The number of data files that each arrival day has now."""
    day = F.regexp_extract("path", "/ingest_day=([^/]*)/", 1).cast("date")
    return table.files().groupBy(day.alias("ingest_day")).agg(F.count("*").alias(column))


def message_table_compaction(spark: SparkSession, source: str, pattern: str = MESSAGES_FILE,
                             files_per_batch: int | None = None) -> DataFrame:
    """Stream messages into a table split by day, join its small files, and let the stream go on.

    One row per day with its rows and its data files before and after.
    """
    root = fresh_folder(spark, "compacted_messages")
    table = VersionedTable(spark, root)

    def stream() -> None:
        start_batch_history(message_stream(spark, source, pattern, files_per_batch), table, f"{root}/_checkpoint",
                            partition_by=["ingest_day"]).awaitTermination()

    stream()
    before = saved_counts(files_per_day(table, "files_before"))
    table.compact()
    after = saved_counts(files_per_day(table, "files_after"))
    stream()
    rows = table.read().groupBy("ingest_day").agg(F.count("*").alias("row_count"))
    return rows.join(before, "ingest_day").join(after, "ingest_day").select("ingest_day", "row_count", "files_before", "files_after")


def saved_counts(per_day: DataFrame) -> DataFrame:
    """One row per day, fixed as it is now."""
    return per_day.sparkSession.createDataFrame(per_day.collect(), per_day.schema)


def state_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "published_states")
    run_publish(spark, data_dir, f"{root}/messages", f"{root}/rejects", RESPONSES_FILE)
    return spark.read.parquet(f"{root}/messages").select("response_id", "position", "body")


def latest_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "latest_positions")
    table = VersionedTable(spark, f"{root}/snapshot")
    query = start_latest_positions(message_stream(spark, data_dir, MESSAGES_FILE), table,
                                   f"{root}/_checkpoint")
    query.awaitTermination()
    return table.read()


def hourly_traffic_by_country(spark: SparkSession, data_dir: str, pattern: str = MESSAGES_FILE,
                              files_per_batch: int | None = None) -> DataFrame:
    """Count all messages as a stream, then start it again on its checkpoint, which finds nothing new."""
    folder = fresh_folder(spark, "hourly_traffic")
    for _ in range(2):
        query = start_hourly_traffic(message_stream(spark, data_dir, pattern, files_per_batch), folder)
        query.awaitTermination()
    return read_hourly_traffic(spark, folder)


def parse_bronze_stream(spark: SparkSession, bronze_sink: str, silver_sink: str) -> None:
    """Stream the bronze sink into the parsed silver table (typed fields, envelope kept)."""
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_sink)
    parsed = (bronze.select(*ENVELOPE_KEEP, state_elements("body").alias("_elements"))
              .select(*ENVELOPE_KEEP, *state_typed_columns(F.col("_elements"))))
    query = (parsed.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{silver_sink}/_checkpoint")
             .trigger(availableNow=True).start(silver_sink))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def traffic_stream_to_snapshot(spark: SparkSession, data_dir: str,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ingest, parse, and append the last hour's latest positions to the snapshot table."""
    root = fresh_folder(spark, "traffic")
    bronze, silver = f"{root}/bronze/state_messages", f"{root}/silver/state_messages"
    run_ingest(spark, data_dir, bronze, MESSAGES_FILE)
    parse_bronze_stream(spark, bronze, silver)
    parsed = spark.read.parquet(silver).select(*POSITION_FIELDS)
    table = VersionedTable(spark, f"{root}/silver/flight_traffic_hourly")
    append_snapshot(table, latest_positions(parsed, utc_timestamp(as_of)), run_id=f"snapshot-{as_of}")
    return table.read()

