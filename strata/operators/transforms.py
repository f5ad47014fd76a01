"""Row-preserving column transforms used by the cleaning tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text written where an airport code or link is missing.
NO_DATA = "No Data"


def upper_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Upper-case text columns in place; nothing is trimmed."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def fill_missing(df: DataFrame, columns: list[str], value: str = NO_DATA) -> DataFrame:
    """Replace nulls in the named text columns; empty strings and other columns stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.drop(*columns)


def all_as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string: integers as plain digits, text unchanged, null kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def join_suffixed(left: DataFrame, right: DataFrame, keys: dict[str, str], suffix: str, null_safe: bool = False) -> DataFrame:
    """Every pair of rows with equal keys (``keys`` names left and right columns); the right side's columns end in ``suffix``.

    Names that both sides have stay apart that way, also where one table is joined
    twice. With ``null_safe``, null keys match null keys.
    """
    right = right.select(*[F.col(c).alias(f"{c}{suffix}") for c in right.columns])
    pairs = [(left[a], right[f"{b}{suffix}"]) for a, b in keys.items()]
    return left.join(right, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs], "inner")
