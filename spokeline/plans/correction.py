"""Where trips really began and ended, when their positions contradict their stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.geo import EARTH_RADIUS_M, haversine_m, parse_point, station_point
from spokeline.operators import validate as v
from spokeline.operators.quality import valid_only
from spokeline.plans.layers import AS_OF, raw_tables
from spokeline.plans.risk import GPS_MISMATCH_METRES
from spokeline.session import new_work_dir
from spokeline.sources.store import TableStore

AXES = ("x", "y", "z")
# Cubes that halve the Earth's width this many times: about 1600, 100, 6 and 0.8 km wide.
LEVELS = (3, 7, 11, 14)
ROUNDING = 2 / EARTH_RADIUS_M  # distances that round to the same metre differ by less


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """A position on a sphere of radius 1, so that poles and the date line are no special cases."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [c.alias(a) for a, c in zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]


def _cube(level: int) -> list[Column]:
    return [F.floor((F.col(a) + 1) * 2 ** (level - 1)).cast("int").alias(f"c{a}") for a in AXES]


def _closest_cubes(cubes: DataFrame, level: int) -> DataFrame:
    """Of each point's cubes, those that may hold its nearest station: none is farther away
    than the far corner of the closest cube."""
    width = 2.0 ** (1 - level)
    low = {a: F.col(f"c{a}") * width - 1 - F.col(a) for a in AXES}
    least = sum((F.pow(F.greatest(d, -d - width, F.lit(0.0)), 2) for d in low.values()), F.lit(0.0))
    most = sum((F.pow(F.greatest(F.abs(d), F.abs(d + width)), 2) for d in low.values()), F.lit(0.0))
    bound = F.min(F.sqrt(most)).over(Window.partitionBy("lat", "lon"))
    return cubes.withColumns({"_least": F.sqrt(least), "_bound": bound}).filter(F.col("_least") <= F.col("_bound") + ROUNDING).drop("_least", "_bound")


def nearest_stations(points: DataFrame, stations: DataFrame) -> DataFrame:
    """The nearest station of every point, however far: lat, lon, distance_m, station_id.

    Both tables hold lat and lon. Cubes that hold stations are narrowed down from coarse to fine,
    so that a point meets the few stations around the nearest one only. Among equal distances in
    whole metres the least station_id wins.
    """
    placed = stations.select("station_id", "lat", "lon", *_in_space(F.col("lat"), F.col("lon")))
    keys = [f"c{a}" for a in AXES]
    coarsest = placed.agg(F.collect_set(F.struct(*_cube(LEVELS[0]))).alias("cubes"))  # 729 at most
    found = (points.select("lat", "lon").distinct().select("lat", "lon", *_in_space(F.col("lat"), F.col("lon")))
             .withColumn("cube", F.explode(coarsest.scalar())).select("lat", "lon", *AXES, "cube.*"))
    found = _closest_cubes(found, LEVELS[0])
    for coarse, fine in zip(LEVELS, LEVELS[1:]):
        inner = placed.select(*_cube(fine)).distinct().select(
            *[F.shiftright(k, fine - coarse).alias(k) for k in keys], *[F.col(k).alias(f"_{k}") for k in keys])
        found = found.join(inner, keys).select("lat", "lon", *AXES, *[F.col(f"_{k}").alias(k) for k in keys])
        found = _closest_cubes(found, fine)
    held = placed.select("station_id", F.struct("lat", "lon").alias("at"), *_cube(LEVELS[-1]))
    metres = F.floor(haversine_m(F.struct("lat", "lon"), F.col("at")) + 0.5).cast("bigint")
    return (found.join(held, keys).groupBy("lat", "lon").agg(F.min(F.struct(metres.alias("distance_m"), F.col("station_id"))).alias("best"))
            .select("lat", "lon", "best.*"))


def doubtful_sides(rentals: DataFrame, stations_valid: DataFrame, metres: float = GPS_MISMATCH_METRES) -> DataFrame:
    """Starts and ends with a position whose station is unknown or more than `metres` away."""
    side = lambda name: F.struct(F.lit(name.upper()).alias("side"), F.col(f"{name}_station_id").alias("stated_station_id"),
                                 parse_point(F.col(f"{name}_gps")).alias("p"))
    sides = (rentals.filter(F.col("rental_id").isNotNull()).select("rental_id", F.explode(F.array(side("start"), side("end"))).alias("s"))
             .select("rental_id", "s.*").filter(F.col("p").isNotNull()))
    known = stations_valid.select(F.col("station_id").alias("stated_station_id"), station_point(F.col("latitude"), F.col("longitude")).alias("at"), F.lit(True).alias("known"))
    return (sides.join(known, "stated_station_id", "left").filter(F.col("known").isNull() | (haversine_m(F.col("p"), F.col("at")) > metres))
            .select("rental_id", "side", "stated_station_id", "p.lat", "p.lon"))


def trip_station_correction(spark: SparkSession, tables_dir: str, metres: float = GPS_MISMATCH_METRES, as_of=AS_OF) -> DataFrame:
    """For trips whose position contradicts their station, the station nearest to the position."""
    raw, store = raw_tables(spark, tables_dir), TableStore(spark, new_work_dir(spark, "station-correction"))
    stations = store.write_version("stations", v.validate_stations(raw.stations(), as_of), 1)
    sides = store.write_version("sides", doubtful_sides(v.dedup_rentals(raw.rentals()), stations, metres), 1)
    candidates = (valid_only(stations).select("station_id", station_point(F.col("latitude"), F.col("longitude")).alias("p"))
                  .filter(F.col("p").isNotNull()).select("station_id", "p.*"))
    return (sides.join(nearest_stations(sides, candidates), ["lat", "lon"]).filter(~F.col("station_id").eqNullSafe(F.col("stated_station_id")))
            .select("rental_id", "side", "stated_station_id", F.col("station_id").alias("suggested_station_id"), "distance_m"))
