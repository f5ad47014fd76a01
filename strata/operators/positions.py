"""Queries over parsed aircraft positions: windows, boxes, tracks, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import utc_date

# Area polled for positions: latitude and longitude bounds in degrees.
POLLED_BOX = {
    "lat_min": 24.396308, "lat_max": 49.384358,
    "lon_min": -124.566009, "lon_max": -66.934570,
}

# Lookback of the hourly snapshot, in seconds.
SNAPSHOT_LOOKBACK_SECONDS = 3600


def cutoff(as_of: Column, lookback_seconds: int) -> Column:
    return as_of - F.make_interval(secs=F.lit(lookback_seconds))


def filter_recent(df: DataFrame, ts: str, as_of: Column,
                  lookback_seconds: int = SNAPSHOT_LOOKBACK_SECONDS) -> DataFrame:
    """Rows at or after ``as_of - lookback``; there is no upper bound; null times drop."""
    return df.where(F.col(ts) >= cutoff(as_of, lookback_seconds))


def in_box(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
           box: dict[str, float] | None = None) -> DataFrame:
    """Rows whose coordinates fall in the box, edges included; null coordinates drop."""
    b = box or POLLED_BOX
    return df.where(F.col(lat).between(b["lat_min"], b["lat_max"])
                    & F.col(lon).between(b["lon_min"], b["lon_max"]))


def latest_rows(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Every row at its key's greatest ``ts``; ties and repeated rows are kept.

    Written as ``rank() == 1`` so Spark plans a partial group limit before the
    shuffle: each map task forwards only its own latest rows per key, which
    keeps a key that holds a large share of the rows from landing whole in
    one task.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
              .withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def with_date_position(df: DataFrame, ts: str = "time_position") -> DataFrame:
    return df.withColumn("date_position", utc_date(ts))


def latest_positions(df: DataFrame, as_of: Column, key: str = "callsign",
                     ts: str = "time_position",
                     lookback_seconds: int = SNAPSHOT_LOOKBACK_SECONDS) -> DataFrame:
    """Each key's latest positions within the lookback, with their UTC date."""
    recent = filter_recent(df.select(key, ts, "longitude", "latitude"), ts, as_of, lookback_seconds)
    return with_date_position(latest_rows(recent, key, ts), ts)


def last_seen(df: DataFrame, key: str = "callsign", ts: str = "time_position") -> DataFrame:
    """Per non-null key: greatest ``ts`` and the number of rows (partial aggregation)."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(ts).alias(f"last_{ts}"), F.count(F.lit(1)).alias("messages")))


def track(df: DataFrame, key: str, value: str, ts: str = "time_position") -> DataFrame:
    """One key's rows, newest first with null times last."""
    return df.where(F.col(key) == F.lit(value)).orderBy(F.col(ts).desc_nulls_last())


def newest(df: DataFrame, ts: str, k: int, tiebreak: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the latest ``ts`` (a map-side top-k, then one merge)."""
    order = [F.col(ts).desc()] + [F.col(c).desc() for c in (tiebreak or [])]
    return df.orderBy(*order).limit(k)
