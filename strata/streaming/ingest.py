"""Ingest broker messages into an append-only bronze table, split by arrival day."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.state import ENVELOPE_SCHEMA, body_text
from strata.functions.times import utc_date
from strata.operators.versioning import VersionedTable
from strata.sources.tables import stream_files

INGEST_COLUMNS = ["body", "partition", "offset", "sequenceNumber", "enqueuedTime",
                  "partitionKey", "ingest_day"]


def message_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files in ``folder``, with the broker envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return stream_files(reader, folder, pattern)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the body as UTF-8 text and add the UTC arrival day; nothing else changes."""
    return messages.select(
        body_text("body").alias("body"), "partition", "offset", "sequenceNumber",
        "enqueuedTime", "partitionKey", utc_date("enqueuedTime").alias("ingest_day"))


def checkpoint_of(sink: str) -> str:
    """The checkpoint is kept with the sink; names starting with '_' are not data."""
    return f"{sink}/_checkpoint"


def start_ingest(messages: DataFrame, sink: str, *, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append decoded messages to a Parquet sink partitioned by ``ingest_day``.

    The file sink commits each micro-batch through its metadata log, so
    readers of the sink folder never see a partial batch, and the checkpoint
    makes a restart continue exactly where the last committed batch ended.
    """
    writer = (decode_messages(messages).writeStream.format("parquet")
              .outputMode("append").partitionBy("ingest_day")
              .option("checkpointLocation", checkpoint_of(sink)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def run_ingest(spark: SparkSession, source: str, sink: str, pattern: str = "*.parquet",
               files_per_batch: int | None = None) -> StreamingQuery:
    """Ingest everything that has arrived in ``source`` and stop."""
    query = start_ingest(message_stream(spark, source, pattern, files_per_batch), sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the sink; files of an unfinished batch are not listed."""
    return spark.read.parquet(sink).select(*INGEST_COLUMNS)


def read_sink_files(spark: SparkSession, sink: str, pattern: str = "*.parquet") -> DataFrame:
    """The sink's committed data files selected by file-name pattern."""
    return spark.read.option("pathGlobFilter", pattern).parquet(sink).select(*INGEST_COLUMNS)


def daily_views(spark: SparkSession, sink: str, prefix: str) -> DataFrame:
    """Register one view per arrival day, named ``<prefix>_<yyyyMMdd>``.

    Each view reads the sink with a filter on the partition column, so a
    query on one day reads only that day's folder. Returns the day stamps
    with their row counts (one row per day, a small result).
    """
    per_day = (read_sink(spark, sink).groupBy("ingest_day")
               .agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.date_format("ingest_day", "yyyyMMdd").alias("day_stamp"),
                       "ingest_day", "row_count"))
    days = per_day.collect()
    for row in days:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}_{row.day_stamp} AS "
                  f"SELECT * FROM parquet.`{sink}` WHERE ingest_day = DATE'{row.ingest_day}'")
    return spark.createDataFrame([(r.day_stamp, r.row_count) for r in days],
                                 "day_stamp string, row_count bigint")


def store_day(spark: SparkSession, sink: str, day: dt.date, database: str, prefix: str = "state_messages") -> str:
    """Store one day of the sink in the catalog as ``<database>.<prefix>_<yyyyMMdd>`` and return that name.

    Later sessions of the same catalog read it, late messages of the day included.
    It reads only the day's folder and holds no copy of the rows.
    """
    name = f"{database}.{prefix}_{day:%Y%m%d}"
    columns = ", ".join(f"`{c}`" for c in INGEST_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{sink}` WHERE ingest_day = DATE'{day}'")
    return name


def table_growth(spark: SparkSession, source: str, sink: str, days: Iterable[dt.date],
                 deliver: Callable[[dt.date], None], database: str) -> DataFrame:
    """Fill the sink day by day through one stream and query it after every day.

    ``deliver`` puts a day's messages below ``source``; it is called for the next day
    once the day before can be queried. One row per day says how many rows the day
    and the whole sink then have and when the newest arrived. Every day is stored
    in ``database``. An error of the stream or of a query ends the job.

    The sink only gains files and never changes one, so each query reads the files
    that the queries before have not counted: all of them at first, then the new ones.
    """
    query = start_ingest(message_stream(spark, source), sink, available_now=False)
    counted: set[str] = set()
    rows_by_day: Counter[dt.date | None] = Counter()
    newest = None
    grown = []
    try:
        for day in days:
            deliver(day)
            query.processAllAvailable()
            store_day(spark, sink, day, database)
            table = read_sink(spark, sink)
            added = {path.rsplit("/", 1)[-1] for path in table.inputFiles()} - counted
            arrived = table.where(F.col("_metadata.file_name").isin(added)).groupBy("ingest_day").agg(
                F.count("*").alias("row_count"), F.max(F.unix_micros("enqueuedTime")).alias("newest"))
            for row in arrived.collect():
                rows_by_day[row.ingest_day] += row.row_count
                newest = max((t for t in (newest, row.newest) if t is not None), default=None)
            counted |= added
            grown.append((day, rows_by_day[day], rows_by_day.total(), newest))
    finally:
        query.stop()
    return (spark.createDataFrame(grown, "ingest_day date, day_rows bigint, total_rows bigint, newest bigint")
            .withColumn("newest", F.timestamp_micros("newest")))


def live_counts(spark: SparkSession, query: StreamingQuery, sink: str,
                poll_seconds: float = 0.5) -> list[int]:
    """Count the sink's committed rows between micro-batches until the stream stops."""
    counts = []
    while query.isActive:
        query.awaitTermination(poll_seconds)
        try:
            counts.append(read_sink(spark, sink).count())
        except AnalysisException:  # the sink holds no file yet
            continue
    if query.exception() is not None:
        raise query.exception()
    counts.append(read_sink(spark, sink).count())
    return counts


def batch_run_id(batch: DataFrame, checkpoint: str, batch_id: int) -> str:
    """Names one micro-batch of one stream: the id in the stream's checkpoint and the batch's number."""
    stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream}/batch-{batch_id}"


def start_batch_history(messages: DataFrame, table: VersionedTable, checkpoint: str,
                        *, available_now: bool = True, partition_by: list | None = None) -> StreamingQuery:
    """Append each micro-batch to a versioned table as its own version; ``partition_by`` counts for a new table.

    The stream's and the batch's ids are recorded as the version's run id, so
    a micro-batch that Spark replays after a failure is recognised and adds
    nothing, while batches of other streams are never taken for it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, run_id=batch_run_id(batch, checkpoint, batch_id), operation="STREAMING UPDATE",
                     partition_by=partition_by)

    writer = (decode_messages(messages).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ reference SQL
# What the sink holds once every message has been ingested.

INGESTED_MESSAGES_SQL = """
SELECT decode(body) AS body, partition, "offset", sequenceNumber, enqueuedTime, partitionKey,
       CAST(timezone('UTC', enqueuedTime) AS DATE) AS ingest_day
FROM state_messages
"""

DAILY_COUNTS_SQL = """
SELECT strftime(CAST(timezone('UTC', enqueuedTime) AS DATE), '%Y%m%d') AS day_stamp, count(*) AS row_count
FROM state_messages GROUP BY 1
"""

TABLE_GROWTH_SQL = """
SELECT CAST(timezone('UTC', enqueuedTime) AS DATE) AS ingest_day, count(*) AS day_rows,
       CAST(sum(count(*)) OVER (ORDER BY CAST(timezone('UTC', enqueuedTime) AS DATE)) AS BIGINT) AS total_rows,
       max(enqueuedTime) AS newest
FROM state_messages GROUP BY 1
"""

MESSAGE_COUNT_SQL = "SELECT count(*) AS row_count FROM state_messages"
