"""Publish polled API responses as one message per aircraft state.

Responses are read as a stream; two file sinks share the source: messages
(one per element of ``states``) and a side table of responses that yield
nothing usable. Each sink has its own checkpoint, so each is exactly-once
and a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.traffic import api_states, unusable_responses
from strata.sources.tables import stream_files

RESPONSE_SCHEMA = "response_id bigint, polled_at timestamp, status_code int, body string"


def response_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    return stream_files(spark.readStream.schema(RESPONSE_SCHEMA), folder, pattern)


def state_messages(responses: DataFrame) -> DataFrame:
    """Response id, position and the state encoded as UTF-8 JSON bytes."""
    return api_states(responses).select(
        "response_id", "position", F.encode(F.to_json("_state"), "UTF-8").alias("body"))


def start_publish(responses: DataFrame, messages_sink: str, rejects_sink: str) -> list[StreamingQuery]:
    queries = []
    for frame, sink in ((state_messages(responses), messages_sink),
                        (unusable_responses(responses), rejects_sink)):
        queries.append(frame.writeStream.format("parquet").outputMode("append")
                       .option("checkpointLocation", f"{sink}/_checkpoint")
                       .trigger(availableNow=True).start(sink))
    return queries


def run_publish(spark: SparkSession, source: str, messages_sink: str, rejects_sink: str,
                pattern: str = "*.parquet") -> None:
    for query in start_publish(response_stream(spark, source, pattern), messages_sink, rejects_sink):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
