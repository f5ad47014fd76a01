"""Reading the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_files(reader: DataStreamReader, folder: str, pattern: str) -> DataFrame:
    """Stream the Parquet files in ``folder`` whose names match ``pattern``.

    A pattern without wildcards names one table, which may be a file or a folder of files.
    """
    if "*" in pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A file source takes a single file only through a glob, here one with a single alternative.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")
