"""Keep each callsign's latest position current while messages stream in.

Each micro-batch is reduced to its own latest rows per callsign, combined
with the current snapshot and reduced again; the result replaces the
snapshot as a new version of a versioned table. The snapshot holds a few
rows per aircraft, so its size follows the fleet, not the message volume.
A late message with an older time loses the ranking and changes nothing.
The version records the stream and the batch, so a replayed batch is a no-op, and a
restart on the same checkpoint continues from the stored snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.operators.positions import latest_rows, with_date_position
from strata.operators.versioning import VersionedTable
from strata.plans.traffic import positions
from strata.streaming.ingest import batch_run_id


def merge_latest(table: VersionedTable, batch_positions: DataFrame, run_id: str) -> None:
    """Merge one batch into the snapshot; a ``run_id`` that the snapshot has seen changes nothing."""
    if table.exists():
        current = table.read().select("callsign", "time_position", "longitude", "latitude")
        candidates = current.unionByName(batch_positions)
    else:
        candidates = batch_positions
    latest = with_date_position(latest_rows(candidates, "callsign", "time_position"))
    table.create(latest, run_id=run_id, operation="STREAMING MERGE")


def start_latest_positions(messages: DataFrame, table: VersionedTable, checkpoint: str,
                           *, available_now: bool = True) -> StreamingQuery:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(table, positions(batch), batch_run_id(batch, checkpoint, batch_id))

    writer = positions_source(messages).writeStream.foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def positions_source(messages: DataFrame) -> DataFrame:
    """The raw messages; parsing happens per batch so it can reuse the batch parser."""
    return messages.select("body")
