"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = "1970-01-01 00:00:00"
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)  # seconds from year 1 to the end of year 9999


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(seconds: Column, where: Column | None = None) -> Column:
    fits = seconds.between(*_EPOCH_RANGE)
    return F.when(fits if where is None else where & fits, seconds)


def epoch_to_timestamp(seconds: Column | str, where: Column | None = None) -> Column:
    """Epoch seconds (integral) to a timestamp instant; null and years outside 1 to 9999 give null.

    So do rows for which ``where`` is not true, if it is given.
    """
    return F.timestamp_seconds(_in_range(col_of(seconds), where))


def epoch_to_utc_text(seconds: Column | str) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` text in UTC.

    The instant is shifted onto a zone-less timestamp before formatting, so
    the text does not depend on ``spark.sql.session.timeZone``.
    """
    ntz = F.timestamp_add("SECOND", _in_range(col_of(seconds)), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))
    return F.date_format(ntz, "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def day_stamp(ts: Column | str) -> Column:
    """The UTC day of a timestamp as ``yyyyMMdd`` text."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def utc_timestamp(text: str) -> Column:
    """A literal instant given as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.lit(f"{text}+00:00").cast("timestamp")
