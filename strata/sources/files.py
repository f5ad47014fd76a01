"""Landing raw source files and listing what a folder or table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.transforms import all_as_text


def land_raw(spark: SparkSession, source: str, target_table: str, *, fmt: str = "parquet",
             options: dict | None = None) -> DataFrame:
    """Copy a source into a bronze table with every value kept as text.

    CSV sources are read without type inference, so every field arrives as
    the text it was sent; typed sources are cast to text (integers as plain
    digits, null kept). ``source_file`` records the file each row came from.
    Nothing is dropped or cleaned, and the job is one scan and one write.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    raw = reader.load(source)
    landed = all_as_text(raw).withColumn("source_file", F.col("_metadata.file_path"))
    landed.write.mode("overwrite").format("parquet").saveAsTable(target_table)
    return spark.table(target_table)


def file_inventory(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Files under ``path`` (recursively) with size and modification time.

    File contents are never read: only ``path``, ``length`` and
    ``modificationTime`` of the binary-file source are selected. Names that
    start with ``_`` or ``.`` (commit markers, checksums) are skipped by
    Spark's file listing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select("path", "length", "modificationTime")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table (metadata lookup, no data read)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"table {table} has no location")
    return rows[0].data_type
