"""Keep hourly counts of messages and aircraft per country current while messages stream in.

Spark's state store holds the number of messages of each aircraft in each hour and
country, without a watermark, so no message is too late. Every micro-batch writes the
groups that it changed into a folder of its own, which a replayed batch writes again.
Counts only grow, so the highest one of a group is its current one, and distinct
aircraft are its number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.traffic import PARSED_STATES_SQL, parse_typed

GROUP = ["hour", "origin_country", "icao24"]
COUNTS_SCHEMA = "hour timestamp, origin_country string, icao24 string, messages bigint"


def start_hourly_traffic(messages: DataFrame, folder: str, *, available_now: bool = True) -> StreamingQuery:
    """Count a stream of broker messages; ``folder`` keeps the counts and the checkpoint, from which a restart continues."""
    fields = parse_typed(messages, ["icao24", "origin_country", "time_position"], keep=[]).where("time_position is not null")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time_position") / 3600) * 3600).alias("hour")
    counts = fields.select(hour, "origin_country", "icao24").groupBy(*GROUP).agg(F.count("*").alias("messages"))

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The current ``messages`` and ``aircraft`` of every hour and country."""
    changes = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts")
    current = changes.groupBy(*GROUP).agg(F.max("messages").alias("messages"))
    return current.groupBy("hour", "origin_country").agg(F.sum("messages").alias("messages"), F.count("icao24").alias("aircraft"))


HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', time_position) AS hour, origin_country, count(*) AS messages, count(DISTINCT icao24) AS aircraft
FROM ({PARSED_STATES_SQL}) p WHERE time_position IS NOT NULL GROUP BY ALL
"""
