"""What aircraft did: landings and take-offs at airports, and hourly snapshots with registry details."""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.times import utc_date
from strata.llm.storage import saved
from strata.operators.positions import with_date_position
from strata.plans.traffic import PARSED_STATES_SQL, parse_typed
from strata.session import fresh_folder
from strata.sources.tables import read_table

EARTH_RADIUS_KM = 6371
AIRPORT_RADIUS_KM = 50

_DENSE = 9  # a search starts closer when a cell of the grid holds more than so many airports


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


class _Grid:
    """Cells of which a place's own and the neighbouring ones hold everything within ``radius_km``, also across the date line and the poles."""

    def __init__(self, radius_km: float):
        self.reach = math.degrees(radius_km / EARTH_RADIUS_KM)
        self.height = 1.1 * self.reach  # degrees of latitude per band of cells

    def band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self.height).cast("int")

    def cells_in(self, band: Column) -> Column:
        """How many cells go round the earth in a band, each at least as wide as the radius seen from this or a neighbouring band."""
        furthest = F.greatest(F.abs((band - 1) * self.height - 90), F.abs((band + 2) * self.height - 90))
        width = F.degrees(F.asin(F.least(F.sin(F.radians(F.lit(self.reach))) / F.cos(F.radians(furthest)), F.lit(1.0))))
        return F.when(furthest + self.reach >= 90, 1).otherwise(F.floor(360 / width)).cast("int")

    def cell(self, longitude: Column, band: Column, shift: int = 0) -> Column:
        return F.pmod(F.floor((longitude + 180) / 360 * self.cells_in(band)).cast("int") + shift, self.cells_in(band))

    def placed(self, spots: DataFrame) -> DataFrame:
        """Add the ``band`` and ``cell`` in which each spot lies."""
        return spots.withColumn("band", self.band(F.col("lat"))).withColumn("cell", self.cell(F.col("lon"), F.col("band")))


def _nearest_within(places: DataFrame, spots: DataFrame, radius_km: float) -> DataFrame:
    """Each distinct place with the nearest spot within the radius; ``ident`` and ``distance_km`` are null if there is none."""
    grid = _Grid(radius_km)
    around = F.explode(F.array(*[grid.band(F.col("latitude")) + i for i in (-1, 0, 1)])).alias("band")
    cells = F.array_distinct(F.array(*[grid.cell(F.col("longitude"), F.col("band"), i) for i in (-1, 0, 1)]))
    looking = places.select("*", around).select("*", F.explode(cells).alias("cell"))
    away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    found = looking.join(grid.placed(spots), ["band", "cell"], "left").withColumn("away", away)
    nearest = F.min(F.when(F.col("away") <= radius_km, F.struct("away", "id", "airport"))).alias("nearest")
    return found.groupBy(*places.columns).agg(nearest).select(*places.columns, F.col("nearest.airport").alias("ident"), F.col("nearest.away").alias("distance_km"))


def nearest_airports(places: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``ident`` and ``distance_km`` of the nearest airport within ``AIRPORT_RADIUS_KM``; both are null if there is none.

    Equal distances go to the smallest ``id``. Equal rows of ``places`` become one. Where
    airports lie close together, places first look for one nearby, and only those that
    find none look three times as far, so that few airports are compared with each place.
    """
    spots = airports.groupBy(F.col("latitude_deg").alias("lat"), F.col("longitude_deg").alias("lon")).agg(F.min(F.struct("id", "ident")).alias("first"))
    spots = spots.select("lat", "lon", "first.id", F.col("first.ident").alias("airport"))
    fullest = _Grid(AIRPORT_RADIUS_KM).placed(spots).groupBy("band", "cell").count().agg(F.max("count")).first()[0] or 0
    closer = 0
    while fullest > _DENSE ** (closer + 1):
        closer += 1
    near = []
    for step in range(closer, 0, -1):
        searched = saved(_nearest_within(places, spots, AIRPORT_RADIUS_KM / 3 ** step), "nearest_airports")
        near.append(searched.where("distance_km is not null"))
        places = searched.where("distance_km is null").select(*places.columns)
    return functools.reduce(DataFrame.unionByName, near, _nearest_within(places, spots, AIRPORT_RADIUS_KM))


def ground_changes(states: DataFrame) -> DataFrame:
    """Landings and take-offs: states on the ground next after one in the air, and the reverse.

    ``states`` has ``icao24``, ``time_position``, ``longitude``, ``latitude`` and
    ``on_ground``; rows with a null are ignored. Of several states of one moment, one on
    the ground counts, then the smallest latitude and longitude. States are compared
    within a day; then only the changes and each day's first and last state are compared
    across days, so that no task holds all states of a busy aircraft.
    """
    state = F.min(F.struct((~F.col("on_ground")).alias("in_air"), "latitude", "longitude")).alias("state")
    states = states.dropna().groupBy("icao24", "time_position").agg(state).select("icao24", "time_position", "state.*", utc_date("time_position").alias("day"))
    in_day = Window.partitionBy("icao24", "day").orderBy("time_position")
    states = states.select("*", F.lag("in_air").over(in_day).alias("before"), F.lead("in_air").over(in_day).alias("after"))
    kept = states.where("before is null or after is null or before <> in_air")
    before = F.coalesce("before", F.lag("in_air").over(Window.partitionBy("icao24").orderBy("time_position")))
    compared = kept.withColumn("before", before)
    return compared.where("before <> in_air").select("icao24", "time_position", F.when(F.col("in_air"), "takeoff").otherwise("landing").alias("movement"), "longitude", "latitude")


def with_registry_details(positions: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``registration``, ``type_code`` and ``operator`` from the registry entry that held at ``time_position``.

    An entry holds from ``valid_from`` until the aircraft's next one; of several of one
    time the greatest ``record_id`` counts. Its nulls stay null. Transponder ids are
    compared without regard to case. Positions without an entry stay.
    """
    details = ["registration", "type_code", "operator"]
    entries = (registry.where("icao24 is not null").groupBy(F.lower("icao24").alias("aircraft"), "valid_from")
               .agg(F.max_by(F.struct(*details), "record_id").alias("entry")))
    entries = entries.withColumn("valid_until", F.lead("valid_from").over(Window.partitionBy("aircraft").orderBy("valid_from")))
    held = (F.lower("icao24") == F.col("aircraft")) & (F.col("time_position") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("time_position") < F.col("valid_until")))
    return positions.join(entries, held, "left").select(*positions.columns, *[F.col("entry")[c].alias(c) for c in details])


def hourly_latest(positions: DataFrame) -> DataFrame:
    """All rows at each aircraft's latest ``time_position`` within every UTC hour, with the ``hour`` first."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time_position") / 3600) * 3600).alias("hour")
    known = positions.where("icao24 is not null and time_position is not null").select(hour, "*")
    place = F.rank().over(Window.partitionBy("icao24", "hour").orderBy(F.desc("time_position")))
    return known.withColumn("place", place).where("place = 1").drop("place")


# ------------------------------------------------------------------ queries

def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing and take-off, with the nearest airport."""
    states = parse_typed(read_table(spark, data_dir, "state_messages"), ["icao24", "time_position", "longitude", "latitude", "on_ground"], keep=[])
    return nearest_airports(ground_changes(states), read_table(spark, data_dir, "airports"))


def hourly_snapshots_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly snapshot table of the whole period with registry details, written by date and read back."""
    fields = ["icao24", "callsign", "time_position", "longitude", "latitude"]
    positions = parse_typed(read_table(spark, data_dir, "state_messages"), fields, keep=[])
    rows = with_registry_details(with_date_position(hourly_latest(positions)), read_table(spark, data_dir, "aircraft_registry"))
    folder = fresh_folder(spark, "hourly_snapshots")
    rows.hint("rebalance", "date_position").write.partitionBy("date_position").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


# ------------------------------------------------------------ reference SQL

AIRPORT_MOVEMENTS_SQL = f"""
WITH s AS (
  SELECT icao24, time_position, longitude, latitude, on_ground FROM ({PARSED_STATES_SQL}) p
  WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND on_ground IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY on_ground DESC, latitude, longitude) = 1),
c AS (SELECT *, lag(on_ground) OVER (PARTITION BY icao24 ORDER BY time_position) AS before FROM s),
m AS (SELECT icao24, time_position, CASE WHEN on_ground THEN 'landing' ELSE 'takeoff' END AS movement, longitude, latitude FROM c WHERE before <> on_ground),
d AS (
  SELECT m.icao24, m.time_position, a.id, a.ident, 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians(a.latitude_deg - m.latitude) / 2), 2)
         + cos(radians(m.latitude)) * cos(radians(a.latitude_deg)) * pow(sin(radians(a.longitude_deg - m.longitude) / 2), 2)))) AS distance_km
  FROM m, airports a),
n AS (SELECT * FROM d WHERE distance_km <= {AIRPORT_RADIUS_KM} QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY distance_km, id) = 1)
SELECT m.*, n.ident, n.distance_km FROM m LEFT JOIN n USING (icao24, time_position)
"""

HOURLY_SNAPSHOTS_WITH_DETAILS_SQL = f"""
WITH p AS (
  SELECT date_trunc('hour', time_position) AS hour, icao24, callsign, time_position, longitude, latitude, CAST(timezone('UTC', time_position) AS DATE) AS date_position
  FROM ({PARSED_STATES_SQL}) q WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY icao24, hour ORDER BY time_position DESC) = 1),
r AS (
  SELECT lower(icao24) AS aircraft, valid_from, registration, type_code, operator FROM aircraft_registry
  QUALIFY row_number() OVER (PARTITION BY aircraft, valid_from ORDER BY record_id DESC) = 1)
SELECT p.*, r.registration, r.type_code, r.operator FROM p ASOF LEFT JOIN r ON lower(p.icao24) = r.aircraft AND p.time_position >= r.valid_from
"""
