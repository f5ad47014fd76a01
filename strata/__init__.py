"""strata: tiered batch and streaming tables on stock Apache Spark.

The library lands raw files in a bronze tier, cleans and joins them into
silver, publishes partitioned gold tables, keeps versioned tables with
history, change feeds and clones on plain Parquet, serves masked and
row-filtered views, and ingests aircraft state messages as a stream.

Everything is expressed as DataFrame, Spark SQL or Structured Streaming
jobs; no rows are collected to the driver.
"""

__version__ = "0.1.0"
