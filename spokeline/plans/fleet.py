"""Where bikes and batteries are over time: custody, drain, station service and rebalancing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.geo import EARTH_RADIUS_M, haversine_m, station_point
from spokeline.functions.timeutil import month_starts, to_instant, wall_seconds
from spokeline.operators import validate as v
from spokeline.operators.quality import valid_only
from spokeline.plans.curated import upsert_rentals
from spokeline.plans.layers import AS_OF, raw_tables, validated
from spokeline.plans.reports import daily_flow

SERVICE_FROM = "2025-07-01"
REACH_M = 3000
# The first ring in which stations are paired, and the pairs that a task holds at once.
NEAR_M, PAIRS = 50, 1_000_000
DAY = 86_400


def timed_trips(fact: DataFrame) -> DataFrame:
    """VALID trips with a start and an end."""
    return valid_only(fact).filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())


def custody_breaks(fact: DataFrame) -> DataFrame:
    """Trips that began while their bike was out or should have stood elsewhere.

    One running maximum over a bike's earlier trips gives the latest end of them all, however
    far back that trip began, and the station where it left the bike.
    """
    trips = timed_trips(fact)
    earlier = Window.partitionBy("bike_id").orderBy("start_time", "rental_id").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.struct("end_time", "rental_id", "end_station_id")).over(earlier)
    seen = trips.select("rental_id", "bike_id", "start_station_id", "start_time", last.alias("last"))
    left_at = F.col("last.end_station_id")
    conflict = (F.when(F.col("last.end_time") > F.col("start_time"), "STILL_OUT")
                .when(left_at != F.col("start_station_id"), "ELSEWHERE"))
    return (seen.withColumn("conflict", conflict).filter(F.col("conflict").isNotNull())
            .select("rental_id", "bike_id", "start_station_id",
                    F.when(F.col("conflict") == "ELSEWHERE", left_at).alias("expected_station_id"), "conflict"))


def bike_custody_breaks(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Trips that contradict where their bike should have been: still out, or left elsewhere."""
    return custody_breaks(upsert_rentals(None, validated(spark, tables_dir, as_of).rentals, as_of))


def battery_readings(raw_bikes: DataFrame, bikes_valid: DataFrame) -> DataFrame:
    """Readings (bike_id, time, level) of valid e-bikes: one per bike and load, the last received."""
    typed = v.type_bikes(raw_bikes).filter(F.col("battery_level").isNotNull())
    ebikes = valid_only(bikes_valid).filter(F.col("bike_type") == "EBIKE").select("bike_id")
    received = F.struct("_metadata_filename", "_metadata_file_row_number", "battery_level")
    return (typed.join(ebikes, "bike_id", "left_semi").groupBy("bike_id", F.col("_load_timestamp").alias("time"))
            .agg(F.max(received)["battery_level"].alias("level")))


def battery_drain(readings: DataFrame, fact: DataFrame) -> DataFrame:
    """Battery change between successive readings, and the trips started in between.

    Readings and trips of a bike are merged in order of time, so that each trip meets the last
    reading before it without a range join. A trip at the moment of a reading follows it.
    """
    order = Window.partitionBy("bike_id").orderBy("time")
    spans = (readings.withColumn("to_time", F.lead("time").over(order)).withColumn("then", F.lead("level").over(order))
             .filter(F.col("to_time").isNotNull()))
    trips = valid_only(fact).filter(F.col("start_time").isNotNull()).select(
        "bike_id", F.timestamp_seconds(wall_seconds(F.col("start_time"))).alias("time"), "distance_km", F.lit(1).alias("trip"))
    merged = readings.select("bike_id", "time", F.lit(None).cast("double").alias("distance_km"), F.lit(0).alias("trip")).unionByName(trips)
    before = Window.partitionBy("bike_id").orderBy("time", "trip").rowsBetween(Window.unboundedPreceding, 0)
    ridden = (merged.withColumn("from_time", F.max(F.when(F.col("trip") == 0, F.col("time"))).over(before))
              .filter((F.col("trip") == 1) & F.col("from_time").isNotNull()).groupBy("bike_id", "from_time")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("distance_km").alias("distance_km")))
    return (spans.withColumnRenamed("time", "from_time").join(ridden, ["bike_id", "from_time"], "left")
            .select("bike_id", "from_time", "to_time", (F.col("then") - F.col("level")).alias("battery_change"),
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), F.coalesce("distance_km", F.lit(0.0)).alias("distance_km")))


def bike_battery_drain(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per e-bike, battery change between successive records against the trips ridden in between."""
    tables = validated(spark, tables_dir, as_of)
    readings = battery_readings(raw_tables(spark, tables_dir).bikes(), tables.bikes)
    return battery_drain(readings, upsert_rentals(None, tables.rentals, as_of))


def standing_bikes(fact: DataFrame) -> DataFrame:
    """When bikes arrive at stations and leave them: station_id, at (seconds), change (+1, -1).

    A bike stands where its last ended trip left it while none of its trips is under way, even
    where trips overlap. Its trips are reduced to one row per moment before they are swept.
    """
    trips = timed_trips(fact).select("bike_id", "rental_id", "end_station_id", wall_seconds(F.col("start_time")).alias("start"),
                                     wall_seconds(F.col("end_time")).alias("end"))
    left = F.struct(F.col("end"), F.col("rental_id"), F.col("end_station_id"))
    events = trips.select("bike_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("riding"), F.lit(None).cast("struct<end:bigint,rental_id:string,end_station_id:string>").alias("left")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("riding"), left.alias("left")))).alias("e")).select("bike_id", "e.*")
    moments = events.groupBy("bike_id", "at").agg(F.sum("riding").alias("riding"), F.max("left").alias("left"))
    order = Window.partitionBy("bike_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    stays = (moments.select("bike_id", "at", F.sum("riding").over(so_far).alias("riding"), F.max("left").over(so_far)["end_station_id"].alias("station_id"),
                            F.lead("at").over(order).alias("until"))
             .filter((F.col("riding") == 0) & F.col("station_id").isNotNull()))
    return stays.select("station_id", F.explode(F.array(
        F.struct(F.col("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("e")
    ).select("station_id", "e.*").filter(F.col("at").isNotNull())


def bikes_at_stations(changes: DataFrame) -> DataFrame:
    """Stretches of time with an unchanged number of bikes: station_id, at, until, bikes.

    The balance is carried from day to day first, over one row per station and day. Each day is
    then swept by itself, so that a busy station's events are spread over many tasks.
    """
    day = F.floor(F.col("at") / DAY)
    moments = changes.groupBy("station_id", day.alias("day"), "at").agg(F.sum("change").alias("change"))
    days = moments.groupBy("station_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    order = Window.partitionBy("station_id").orderBy("day")
    carried = days.select("station_id", "day", F.lead("first").over(order).alias("next"),
                          (F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("change")).alias("opening"))
    within = Window.partitionBy("station_id", "day").orderBy("at")
    return (moments.withColumn("bikes", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("until", F.lead("at").over(within)).join(carried, ["station_id", "day"])
            .select("station_id", "at", F.coalesce("until", "next").alias("until"), (F.col("opening") + F.col("bikes")).alias("bikes")))


def _months(first, as_of) -> Column:
    """The months of a period with their part of it in seconds, as an array of structs."""
    seconds = lambda t: int((to_instant(t) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds())
    starts = month_starts(first, as_of)
    ends = [*map(seconds, starts[1:]), seconds(as_of)]
    parts = [(m, max(seconds(m), seconds(first)), min(end, seconds(as_of))) for m, end in zip(starts, ends)]
    return F.array(*[F.struct(F.lit(m).alias("month"), F.lit(a).cast("long").alias("from"), F.lit(b).cast("long").alias("to"))
                     for m, a, b in parts if a < b])


def service_level(fact: DataFrame, stations_valid: DataFrame, first=SERVICE_FROM, as_of=AS_OF) -> DataFrame:
    """Seconds per valid station and month in which it was available, empty and full."""
    stations = valid_only(stations_valid).select("station_id", "capacity")
    months = _months(first, as_of)
    held = bikes_at_stations(standing_bikes(fact)).filter(F.col("bikes") > 0).join(stations, "station_id")
    until = F.coalesce("until", F.lit(2**62))
    touched = F.filter(months, lambda m: (m["from"] < until) & (m["to"] > F.col("at")))
    spent = F.least(until, F.col("m.to")) - F.greatest(F.col("at"), F.col("m.from"))
    used = (held.withColumn("m", F.explode(touched)).withColumn("seconds", spent).groupBy("station_id", F.col("m.month").alias("month"))
            .agg(F.sum("seconds").alias("used"), F.sum(F.when(F.col("bikes") >= F.col("capacity"), F.col("seconds")).otherwise(0)).alias("full")))
    every = stations.select("station_id", F.explode(months).alias("m")).select(
        "station_id", F.col("m.month").alias("month"), (F.col("m.to") - F.col("m.from")).alias("length"))
    used_s, full = F.coalesce("used", F.lit(0)), F.coalesce("full", F.lit(0))
    return every.join(used, ["station_id", "month"], "left").select(
        "station_id", "month", (used_s - full).cast("bigint").alias("available_seconds"),
        (F.col("length") - used_s).cast("bigint").alias("empty_seconds"), full.cast("bigint").alias("full_seconds"))


def station_service_level(spark: SparkSession, tables_dir: str, first=SERVICE_FROM, as_of=AS_OF) -> DataFrame:
    """How long each station was empty, full or in service per month."""
    tables = validated(spark, tables_dir, as_of)
    return service_level(upsert_rentals(None, tables.rentals, as_of), tables.stations, first, as_of)


def near_stations(stations_valid: DataFrame, reach_m: int = REACH_M) -> DataFrame:
    """Ordered pairs of valid stations within reach of each other: a, b, distance_m.

    Stations are put into cubes as wide as the reach, in space around the Earth's centre, so
    that poles and the date line are no special cases. Only neighbouring cubes are compared.
    """
    placed = (valid_only(stations_valid).select("station_id", station_point(F.col("latitude"), F.col("longitude")).alias("p"))
              .filter(F.col("p").isNotNull()))
    lat, lon = F.radians("p.lat"), F.radians("p.lon")
    cube = lambda x: F.floor(x * F.lit(EARTH_RADIUS_M / (reach_m + 1)))
    cells = placed.select("station_id", "p", cube(F.cos(lat) * F.cos(lon)).alias("x"), cube(F.cos(lat) * F.sin(lon)).alias("y"), cube(F.sin(lat)).alias("z"))
    around = cells.select(F.col("station_id").alias("a"), F.col("p").alias("pa"), "x", "y", "z")
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    pairs = around.join(cells.select(F.col("station_id").alias("b"), F.col("p").alias("pb"), "x", "y", "z"), ["x", "y", "z"]).filter("a <> b")
    distance = F.floor(haversine_m(F.col("pa"), F.col("pb")) + 0.5).cast("bigint")
    return pairs.select("a", "b", distance.alias("distance_m")).filter(F.col("distance_m") <= reach_m)


def _near_pairs(lat: np.ndarray, lon: np.ndarray, givers: np.ndarray, takers: np.ndarray, above: int, upto: int) -> Iterator[np.ndarray]:
    """Blocks of (metres, giver, taker) for pairs more than `above` and at most `upto` metres
    apart. Only neighbouring cubes are compared, as in `near_stations`."""
    place = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    cubes = np.floor(place * (EARTH_RADIUS_M / (max(upto, NEAR_M) + 1))).astype(np.int64) + 2**20
    key = cubes @ np.array([2**42, 2**21, 1])
    takers = takers[np.argsort(key[takers], kind="stable")]
    for x, y in product((-1, 0, 1), repeat=2):
        cube = key[givers] + x * 2**42 + y * 2**21
        start = np.searchsorted(key[takers], cube - 1, "left")
        held = np.searchsorted(key[takers], cube + 1, "right") - start
        for block in np.split(np.arange(len(givers)), np.flatnonzero(np.diff(np.cumsum(held) // PAIRS)) + 1):
            n = held[block]
            a = np.repeat(givers[block], n)
            b = takers[np.arange(len(a)) + np.repeat(start[block] - np.cumsum(n) + n, n)]
            h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
            metres = np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(h))) + 0.5).astype(np.int64)
            within = (metres > above) & (metres <= upto)
            yield np.stack([metres[within], a[within], b[within]])


def _day_moves(day: pd.DataFrame, reach_m: int) -> pd.DataFrame:
    """One day's moves. Pairs are looked for in rings that grow outwards, among the stations that
    still have or need bikes, so that those served nearby are never paired with the rest."""
    day = day.sort_values("station_id", ignore_index=True)
    lat, lon, left, moved = np.radians(day["lat"].to_numpy()), np.radians(day["lon"].to_numpy()), day["net"].to_numpy().copy(), []

    def serve(givers: np.ndarray, above: int, upto: int) -> None:
        givers, takers = givers[left[givers] > 0], np.flatnonzero(left < 0)
        if not len(givers) or not len(takers):
            return
        found, n = [], 0
        for block in _near_pairs(lat, lon, givers, takers, above, upto):
            found.append(block)
            n += block.shape[1]
            if n > PAIRS and (upto > above + 1 or len(givers) > 1):  # too many at once: the first of them first
                if upto > above + 1:
                    middle = (above + upto) // 2
                    serve(givers, above, middle)
                    serve(givers, middle, upto)
                else:
                    for half in np.array_split(givers, 2):
                        serve(half, above, upto)
                return
        metres, a, b = np.concatenate(found, axis=1)
        order = np.lexsort((b, a, metres))
        for m, giver, taker in zip(metres[order].tolist(), a[order].tolist(), b[order].tolist()):
            bikes = min(left[giver], -left[taker])
            if bikes > 0:
                left[giver] -= bikes
                left[taker] += bikes
                moved.append((giver, taker, bikes, m))

    above, upto = -1, min(NEAR_M, reach_m)
    while above < reach_m:
        serve(np.arange(len(day)), above, upto)
        above, upto = upto, min(2 * upto, reach_m)
    giver, taker, bikes, metres = np.array(moved, np.int64).reshape(-1, 4).T
    ids = day["station_id"].to_numpy()
    return pd.DataFrame({"day": day["day"].iloc[0], "from_station_id": ids[giver], "to_station_id": ids[taker], "bikes": bikes, "distance_m": metres})


def rebalancing_plan(flow: DataFrame, stations_valid: DataFrame, reach_m: int = REACH_M) -> DataFrame:
    """Bikes to move per day from stations that gained bikes to near ones that lost some.

    The nearest pair is served first, so a day's stations are taken together; days are spread
    over the tasks. A task holds one row for each station of a day, not the pairs of them.
    """
    placed = (valid_only(stations_valid).select("station_id", station_point(F.col("latitude"), F.col("longitude")).alias("p"))
              .filter(F.col("p").isNotNull()).select("station_id", "p.lat", "p.lon"))
    days = flow.filter((F.col("net") != 0) & F.col("day").isNotNull()).select("day", "station_id", "net").join(placed, "station_id")
    return days.groupBy("day").applyInPandas(lambda day: _day_moves(day, reach_m),
                                             "day date, from_station_id string, to_station_id string, bikes bigint, distance_m bigint")


def station_rebalancing_plan(spark: SparkSession, tables_dir: str, reach_m: int = REACH_M, as_of=AS_OF) -> DataFrame:
    """Per day, which bikes to move from stations with net inflow to nearby ones with net outflow."""
    tables = validated(spark, tables_dir, as_of)
    return rebalancing_plan(daily_flow(upsert_rentals(None, tables.rentals, as_of)), tables.stations, reach_m)
