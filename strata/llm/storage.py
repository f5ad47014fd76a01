"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The returned frame starts from files that every executor can read, so
    losing an executor later repeats none of the work that made it, and Spark
    plans what follows from the table's true size.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, all rows of equal ``n`` or none, and no more than ``most`` in all.

    Finds the lowest count that fits from how many rows have each count, so no
    task sorts or holds the rows themselves.
    """
    # One row per power of two and 16 steps between, whatever the counts are.
    step = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    lowest, total = None, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        lowest = row["step"]
    return counts.where(step >= lowest) if lowest is not None else counts.limit(0)
