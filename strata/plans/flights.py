"""Flight delays through the tiers: raw bronze, joined silver, partitioned gold.

Flights are joined to their origin airport on upper-cased codes. The airport
list does not grow with the data, so Spark broadcasts it where its size allows;
otherwise adaptive execution splits the partition of a hub airport. The gold table is
written partitioned by origin from tasks of about equally many rows, so a hub's
flights are split into several files instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.transforms import drop_columns, fill_missing, join_suffixed, upper_columns
from strata.plans.tiers import Tiers
from strata.sources.files import land_raw, table_location
from strata.sources.tables import read_table, table_path

# Column types of the two sources, used to type the text landed in bronze.
FLIGHT_SCHEMA = {
    "date": "string", "delay": "int", "distance": "int",
    "origin": "string", "destination": "string",
}
AIRPORT_SCHEMA = {
    "id": "bigint", "ident": "string", "type": "string", "name": "string",
    "latitude_deg": "double", "longitude_deg": "double", "elevation_ft": "int",
    "continent": "string", "iso_country": "string", "iso_region": "string",
    "municipality": "string", "scheduled_service": "string", "gps_code": "string",
    "iata_code": "string", "local_code": "string", "home_link": "string",
    "wikipedia_link": "string", "keywords": "string",
}

# Airport columns whose nulls become 'No Data' in silver.
FILLED_COLUMNS = ["gps_code", "iata_code", "local_code", "home_link"]

# About how many rows one task sorts and writes into the gold table.
GOLD_TASK_ROWS = 250_000

# Detail columns left out of the gold table.
GOLD_DROPPED = [
    "delay", "id", "latitude_deg", "longitude_deg", "elevation_ft", "iso_country",
    "iso_region", "gps_code", "home_link", "wikipedia_link", "keywords",
]

SILVER_TABLE = "combinedflightdata"
GOLD_TABLE = "flightdata"
GOLD_EXTERNAL_TABLE = "flightdata_external"


def silver_columns(flight_cols: list[str], airport_cols: list[str]) -> list[str]:
    return flight_cols + ["origin_name" if c == "name" else c for c in airport_cols]


def gold_columns(flight_cols: list[str], airport_cols: list[str]) -> list[str]:
    return [c for c in silver_columns(flight_cols, airport_cols) if c not in GOLD_DROPPED]


def join_flights_to_airports(flights: DataFrame, airports: DataFrame,
                             flight_key: str = "origin", airport_key: str = "ident") -> DataFrame:
    """The silver rows: every (flight, airport) pair whose upper-cased codes match.

    ``origin``, ``destination`` and ``ident`` come out upper-cased, nothing is
    trimmed, ``name`` becomes ``origin_name`` and four code columns get
    'No Data' where null. Unmatched flights, unmatched airports and null keys
    give no rows; repeated flights stay repeated.
    """
    f = upper_columns(flights, ["origin", "destination"])
    a = upper_columns(airports, [airport_key]).withColumnsRenamed({"name": "origin_name"})
    joined = f.join(a, f[flight_key] == a[airport_key], "inner")
    out = joined.select(*[f[c] for c in f.columns], *[a[c] for c in a.columns])
    return fill_missing(out, FILLED_COLUMNS)


def typed_from_text(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Give landed text columns their declared types; unparsable text becomes null."""
    return df.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c)
                       for c, t in schema.items()])


def write_silver(df: DataFrame, table: str) -> None:
    """Save the silver table, replacing earlier content."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def by_origin(gold: DataFrame) -> DataFrame:
    """Deal rows to tasks by ranges of origin, about ``GOLD_TASK_ROWS`` to each.

    The number of rows bounds what a task sorts however well they compress. An
    origin with more rows is split by a hash of its other columns.
    """
    tasks = gold.count() // GOLD_TASK_ROWS + 1
    rest = [c for c in gold.columns if c != "origin"]
    return gold.repartitionByRange(tasks, "origin", F.xxhash64(*rest))


def publish_gold(spark: SparkSession, silver_table: str, gold_table: str,
                 external_table: str | None = None) -> DataFrame:
    """Publish gold from silver, partitioned by origin, plus an external name.

    The managed table is replaced together with its schema and partitioning.
    The external table is registered over the managed table's own files (no
    copy), with an explicit schema so codes that look numeric stay text, and
    its partitions are recovered so every origin is visible. Dropping the
    managed table removes the files the external name points at.
    """
    gold = drop_columns(spark.table(silver_table), GOLD_DROPPED)
    (by_origin(gold).write.mode("overwrite").format("parquet").partitionBy("origin")
     .saveAsTable(gold_table))
    if external_table:
        register_external(spark, gold_table, external_table)
    return spark.table(gold_table)


def register_external(spark: SparkSession, managed_table: str, external_table: str) -> None:
    location = table_location(spark, managed_table)
    fields = spark.table(managed_table).schema.fields
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"DROP TABLE IF EXISTS {external_table}")
    spark.sql(f"CREATE TABLE {external_table} ({ddl}) USING parquet "
              f"PARTITIONED BY (origin) LOCATION '{location}'")
    spark.catalog.recoverPartitions(external_table)


def create_shortcut(spark: SparkSession, source_table: str, shortcut: str) -> None:
    """Make a table of one tier readable under another tier's name, without copying."""
    spark.sql(f"CREATE OR REPLACE VIEW {shortcut} AS SELECT * FROM {source_table}")


def drop_external(spark: SparkSession, external_table: str) -> None:
    """Drop an external name if present; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {external_table}")


def join_coverage(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per upper-cased origin: flights, and how many airports match it.

    Both sides are aggregated first (map-side partial counts), so only one
    row per code reaches the join.
    """
    per_origin = (flights.select(F.upper("origin").alias("origin"))
                  .groupBy("origin").agg(F.count(F.lit(1)).alias("flight_rows")))
    per_ident = (airports.select(F.upper("ident").alias("origin"))
                 .groupBy("origin").agg(F.count(F.lit(1)).alias("airport_rows")))
    joined = per_origin.join(per_ident, "origin", "left")
    return joined.select(
        "origin", "flight_rows",
        F.col("airport_rows").isNotNull().alias("matched"),
        F.coalesce("airport_rows", F.lit(0)).cast("bigint").alias("airport_rows"))


def route_counts(gold: DataFrame) -> DataFrame:
    return gold.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("flights"))


def partition_layout(gold: DataFrame) -> DataFrame:
    """Rows per origin partition; only the partition column is read."""
    return gold.groupBy("origin").agg(F.count(F.lit(1)).alias("row_count"))


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns and short type names of a catalog table."""
    return (spark.sql(f"DESCRIBE TABLE {table}")
            .where(~F.col("col_name").startswith("#") & (F.trim("col_name") != ""))
            .select("col_name", "data_type")
            .dropDuplicates(["col_name"]))


# ------------------------------------------------------------------ jobs

def build_silver(spark: SparkSession, data_dir: str, tiers: Tiers) -> str:
    """Join the source tables into the silver table; returns its name."""
    flights = read_table(spark, data_dir, "departure_delays")
    airports = read_table(spark, data_dir, "airports")
    table = f"{tiers.silver}.{SILVER_TABLE}"
    write_silver(join_flights_to_airports(flights, airports), table)
    return table


def build_gold(spark: SparkSession, data_dir: str, tiers: Tiers) -> tuple[str, str]:
    """Silver, then gold with its external name; returns (managed, external)."""
    silver = build_silver(spark, data_dir, tiers)
    gold = f"{tiers.gold}.{GOLD_TABLE}"
    external = f"{tiers.gold}.{GOLD_EXTERNAL_TABLE}"
    publish_gold(spark, silver, gold, external)
    return gold, external


def bronze_to_gold(spark: SparkSession, data_dir: str, tiers: Tiers) -> DataFrame:
    """The whole batch job: land both sources raw, join into silver, publish gold.

    Silver is built from the bronze text, typed back with the source schemas.
    The job checks that the external and managed gold tables count the same
    rows and makes silver readable from the gold tier.
    """
    bronze_flights = land_raw(spark, table_path(data_dir, "departure_delays"),
                              f"{tiers.bronze}.departure_delays")
    bronze_airports = land_raw(spark, table_path(data_dir, "airports"), f"{tiers.bronze}.airports")
    flights = typed_from_text(bronze_flights, FLIGHT_SCHEMA)
    airports = typed_from_text(bronze_airports, AIRPORT_SCHEMA)
    silver = f"{tiers.silver}.{SILVER_TABLE}"
    write_silver(join_flights_to_airports(flights, airports), silver)
    gold = f"{tiers.gold}.{GOLD_TABLE}"
    external = f"{tiers.gold}.{GOLD_EXTERNAL_TABLE}"
    publish_gold(spark, silver, gold, external)
    create_shortcut(spark, silver, f"{tiers.gold}.{SILVER_TABLE}")
    managed_rows, external_rows = (spark.table(gold).agg(F.count(F.lit(1))).first()[0],
                                   spark.table(external).agg(F.count(F.lit(1))).first()[0])
    if managed_rows != external_rows:
        raise RuntimeError(f"external gold table counts {external_rows} rows, managed {managed_rows}")
    return spark.table(gold).select(*gold_columns(list(FLIGHT_SCHEMA), list(AIRPORT_SCHEMA)))


# ------------------------------------------------------- silver by day

def daily_silver(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with their origin airport's name and ``flight_day``, the month and day of departure."""
    names = upper_columns(airports, ["ident"]).select(F.col("ident").alias("_ident"), F.col("name").alias("origin_name"))
    flights = upper_columns(flights, ["origin", "destination"])
    return (flights.join(names, F.col("origin") == F.col("_ident")).drop("_ident")
            .withColumn("flight_day", F.substring("date", 1, 4)))


def write_daily_silver(silver: DataFrame, table: str) -> None:
    """Save the silver table partitioned by ``flight_day``, replacing earlier content."""
    silver.hint("rebalance", "flight_day").write.mode("overwrite").format("parquet").partitionBy("flight_day").saveAsTable(table)


def reload_days(spark: SparkSession, correction: DataFrame, table: str, days: list[str]) -> None:
    """Replace all rows of ``days`` by those of ``correction``; files of other days stay as they are.

    A day for which the correction has no row ends up empty. Loading the same
    correction again changes nothing.
    """
    rows = correction.where(F.col("flight_day").isin(days)).select(*spark.table(table).columns)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.hint("rebalance", "flight_day").write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)
    present = {r.flight_day for r in rows.select("flight_day").distinct().collect()}  # at most one per day
    for day in sorted(set(days) - present):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (flight_day = '{day}')")


# --------------------------------------------- queries over an input folder
# Each takes the session and the folder holding the input tables, runs its
# job in fresh tier databases and returns the result read back.

def _tiers(spark: SparkSession) -> Tiers:
    from strata.session import fresh_folder
    return Tiers.create(spark, fresh_folder(spark, "flights"))


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved silver table, read back."""
    return spark.table(build_silver(spark, data_dir, _tiers(spark)))


def gold_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The managed gold table, read back in source column order."""
    gold, _ = build_gold(spark, data_dir, _tiers(spark))
    cols = gold_columns(list(FLIGHT_SCHEMA), list(AIRPORT_SCHEMA))
    return spark.table(gold).select(*cols)


def flights_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_to_gold(spark, data_dir, _tiers(spark))


def bronze_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land departures and airports as text; returns the landed departures."""
    tiers = _tiers(spark)
    land_raw(spark, table_path(data_dir, "airports"), f"{tiers.bronze}.airports")
    return land_raw(spark, table_path(data_dir, "departure_delays"), f"{tiers.bronze}.departure_delays")


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the two landed bronze tables with size and modification time."""
    from strata.sources.files import file_inventory
    tiers = _tiers(spark)
    for name in ("departure_delays", "airports"):
        land_raw(spark, table_path(data_dir, name), f"{tiers.bronze}.{name}")
    listing = [file_inventory(spark, table_location(spark, f"{tiers.bronze}.{name}"), "*.parquet")
               .withColumn("table_name", F.lit(name)) for name in ("departure_delays", "airports")]
    return listing[0].unionByName(listing[1]).select("table_name", "path", "length", "modificationTime")


def flight_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_coverage(read_table(spark, data_dir, "departure_delays"),
                         read_table(spark, data_dir, "airports"))


def airports_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    airports = read_table(spark, data_dir, "airports").select(
        "id", "ident", "gps_code", "iata_code", "local_code", "home_link",
        "elevation_ft", "wikipedia_link", "keywords")
    return fill_missing(airports, FILLED_COLUMNS)


def flights_with_both_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with all columns of its origin's and its destination's airport."""
    flights = upper_columns(read_table(spark, data_dir, "departure_delays"), ["origin", "destination"])
    airports = upper_columns(read_table(spark, data_dir, "airports"), ["ident"])
    both = join_suffixed(flights, airports, {"origin": "ident"}, "_origin")
    return join_suffixed(both, airports, {"destination": "ident"}, "_destination")


def corrected_silver(spark: SparkSession, flights: DataFrame, correction: DataFrame, airports: DataFrame, days: list[str]) -> DataFrame:
    """Load all flights into a silver table by day, then twice a correction that covers ``days``; returns the table."""
    table = f"{_tiers(spark).silver}.flights_by_day"
    write_daily_silver(daily_silver(flights, airports), table)
    for _ in range(2):
        reload_days(spark, daily_silver(correction, airports), table, days)
    return spark.table(table)


def gold_external_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, external = build_gold(spark, data_dir, _tiers(spark))
    managed = spark.table(gold).agg(F.count(F.lit(1)).alias("managed_rows"))
    ext = spark.table(external).agg(F.count(F.lit(1)).alias("external_rows"))
    # Both sides are single-row aggregates.
    return managed.join(ext, how="cross")


def gold_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, _ = build_gold(spark, data_dir, _tiers(spark))
    return partition_layout(spark.table(gold))


def gold_shortcut_view(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = _tiers(spark)
    silver = build_silver(spark, data_dir, tiers)
    shortcut = f"{tiers.gold}.{SILVER_TABLE}"
    create_shortcut(spark, silver, shortcut)
    return spark.table(shortcut).select("origin", "destination", "ident", "origin_name", "date", "delay")


def drop_external_table_keeps_data(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, external = build_gold(spark, data_dir, _tiers(spark))
    before = spark.table(gold).count()
    drop_external(spark, external)
    drop_external(spark, external)
    after = spark.table(gold).agg(F.count(F.lit(1)).alias("rows_after_drop"))
    if after.first()[0] != before:
        raise RuntimeError("dropping the external table changed the managed table")
    return after.withColumn("external_exists", F.lit(spark.catalog.tableExists(external)))


def describe_silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(spark, build_silver(spark, data_dir, _tiers(spark)))


def route_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    gold, _ = build_gold(spark, data_dir, _tiers(spark))
    return route_counts(spark.table(gold))


# Minutes late from which a departure counts as delayed.
DELAYED_MINUTES = 15


def delay_summary(silver: DataFrame) -> DataFrame:
    """Per (origin, destination): flights, reported delays, mean and worst delay, delayed count.

    One aggregation with map-side partial results, so the hub airport's
    routes are combined in every task before the shuffle.
    """
    reported = F.col("delay").isNotNull()
    return (silver.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count("delay").alias("reported"),
                 F.avg("delay").alias("mean_delay"),
                 F.max("delay").alias("max_delay"),
                 F.count(F.when(reported & (F.col("delay") >= DELAYED_MINUTES), 1)).alias("delayed")))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    flights_df = read_table(spark, data_dir, "departure_delays")
    silver = join_flights_to_airports(flights_df, read_table(spark, data_dir, "airports"))
    return delay_summary(silver)


# ------------------------------------------------------------ reference SQL
# Plain SQL over the input tables (registered as views under their names)
# stating what each job returns; tests compare the jobs with it.

SILVER_FLIGHTS_SQL = """
SELECT f.date, f.delay, f.distance, upper(f.origin) AS origin, upper(f.destination) AS destination,
       a.id, upper(a.ident) AS ident, a.type, a.name AS origin_name, a.latitude_deg, a.longitude_deg,
       a.elevation_ft, a.continent, a.iso_country, a.iso_region, a.municipality, a.scheduled_service,
       coalesce(a.gps_code, 'No Data') AS gps_code, coalesce(a.iata_code, 'No Data') AS iata_code,
       coalesce(a.local_code, 'No Data') AS local_code, coalesce(a.home_link, 'No Data') AS home_link,
       a.wikipedia_link, a.keywords
FROM departure_delays f JOIN airports a ON upper(f.origin) = upper(a.ident)
"""

GOLD_FLIGHTS_SQL = f"""
SELECT date, distance, origin, destination, ident, type, origin_name, continent, municipality,
       scheduled_service, iata_code, local_code
FROM ({SILVER_FLIGHTS_SQL}) s
"""

GOLD_SHORTCUT_SQL = f"""
SELECT origin, destination, ident, origin_name, date, delay FROM ({SILVER_FLIGHTS_SQL}) s
"""

GOLD_PARTITION_LAYOUT_SQL = f"""
SELECT origin, count(*) AS row_count FROM ({SILVER_FLIGHTS_SQL}) s GROUP BY origin
"""

ROUTE_FLIGHT_COUNTS_SQL = f"""
SELECT origin, destination, count(*) AS flights FROM ({SILVER_FLIGHTS_SQL}) s GROUP BY origin, destination
"""

GOLD_EXTERNAL_COUNT_SQL = f"""
SELECT count(*) AS managed_rows, count(*) AS external_rows FROM ({SILVER_FLIGHTS_SQL}) s
"""

ROWS_AFTER_DROP_SQL = f"""
SELECT count(*) AS rows_after_drop, false AS external_exists FROM ({SILVER_FLIGHTS_SQL}) s
"""

FLIGHT_JOIN_COVERAGE_SQL = """
SELECT f.origin, f.flight_rows, a.airport_rows IS NOT NULL AS matched,
       coalesce(a.airport_rows, 0) AS airport_rows
FROM (SELECT upper(origin) AS origin, count(*) AS flight_rows FROM departure_delays GROUP BY 1) f
LEFT JOIN (SELECT upper(ident) AS origin, count(*) AS airport_rows FROM airports GROUP BY 1) a
  ON f.origin = a.origin
"""

AIRPORTS_FILL_MISSING_SQL = """
SELECT id, ident, coalesce(gps_code, 'No Data') AS gps_code, coalesce(iata_code, 'No Data') AS iata_code,
       coalesce(local_code, 'No Data') AS local_code, coalesce(home_link, 'No Data') AS home_link,
       elevation_ft, wikipedia_link, keywords
FROM airports
"""

AIRPORTS_SQL = "SELECT * FROM airports"

FLIGHTS_INFERRED_SQL = """
SELECT CAST(date AS INTEGER) AS date, delay, distance, origin, destination FROM departure_delays
"""

ROUTE_DELAY_SUMMARY_SQL = f"""
SELECT origin, destination, count(*) AS flights, count(delay) AS reported, avg(delay) AS mean_delay,
       max(delay) AS max_delay, count(CASE WHEN delay >= {DELAYED_MINUTES} THEN 1 END) AS delayed
FROM ({SILVER_FLIGHTS_SQL}) s GROUP BY origin, destination
"""

_AIRPORT_COLUMNS = list(AIRPORT_SCHEMA)

FLIGHTS_WITH_BOTH_AIRPORTS_SQL = f"""
SELECT f.date, f.delay, f.distance, upper(f.origin) AS origin, upper(f.destination) AS destination,
       {", ".join(f"{'upper(o.ident)' if c == 'ident' else 'o.' + c} AS {c}_origin" for c in _AIRPORT_COLUMNS)},
       {", ".join(f"{'upper(d.ident)' if c == 'ident' else 'd.' + c} AS {c}_destination" for c in _AIRPORT_COLUMNS)}
FROM departure_delays f JOIN airports o ON upper(f.origin) = upper(o.ident) JOIN airports d ON upper(f.destination) = upper(d.ident)
"""
