"""How many bikes will leave each station per day, from its past departures.

A station's level is its mean departures per day, in which a day counts half as much as one
`HALF_LIFE` days later. Each weekday has a factor: that of the whole network, which gives way
to the station's own as its departures grow in number. Weights are whole numbers, so that sums
don't depend on the order in which Spark adds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.operators.quality import valid_only
from spokeline.plans.curated import upsert_rentals
from spokeline.plans.layers import AS_OF, validated
from spokeline.plans.reports import daily_flow
from spokeline.session import new_work_dir
from spokeline.sources.store import TableStore

FORECAST_FROM = dt.date(2026, 12, 1)
FORECAST_DAYS = 31
REPEAT_DAYS = 35
HALF_LIFE = 90
LONGEST_PAST = 728  # days; the weight of older ones is below half a percent
SHORTEST_PAST = 28  # days; keeps one busy first day from setting a new station's level
SCALE = 10_000  # weight of the last day before the forecast
TRUST = 50  # departures at which a station's own weekday factor counts as much as the network's


def past_weekdays(departures: DataFrame, first: dt.date) -> DataFrame:
    """Per station and weekday before `first`: weighted days and weighted departures.

    Days without departures count too, from the station's first departure on.
    """
    before = departures.filter((F.col("day") < F.lit(first)) & (F.col("day") >= F.lit(first - dt.timedelta(LONGEST_PAST)))
                               & (F.col("departures") > 0) & F.col("station_id").isNotNull())
    opened = F.least(F.min("day"), F.lit(first - dt.timedelta(SHORTEST_PAST)))
    days = (before.groupBy("station_id").agg(opened.alias("opened"))
            .select("station_id", F.explode(F.sequence("opened", F.lit(first - dt.timedelta(1)))).alias("day")))
    age = F.datediff(F.lit(first), F.col("day")) - 1
    weight = F.round(SCALE * F.pow(F.lit(0.5), age / HALF_LIFE)).cast("long")
    return (days.join(before, ["station_id", "day"], "left").withColumn("weight", weight)
            .groupBy("station_id", F.weekday("day").alias("weekday"))
            .agg(F.sum("weight").alias("days"), F.sum(F.col("weight") * F.coalesce("departures", F.lit(0))).alias("left")))


def forecast_departures(departures: DataFrame, stations_valid: DataFrame, first: dt.date = FORECAST_FROM,
                        days: int = FORECAST_DAYS) -> DataFrame:
    """Expected departures per valid station and day, learnt from the days before `first`.

    departures: station_id, day, departures. A station that no bike ever left gets 0.
    """
    past = past_weekdays(departures, first)
    total = past.groupBy("weekday").agg(F.sum("days").alias("days"), F.sum("left").alias("left"))
    every = Window.partitionBy(F.lit(0))  # seven rows
    factor = F.try_divide(F.col("left") / F.col("days"), F.sum("left").over(every) / F.sum("days").over(every))
    network = total.select("weekday", factor.alias("factor"))
    of_station = Window.partitionBy("station_id")
    level = F.sum("left").over(of_station) / F.sum("days").over(of_station)
    expected = F.col("level") * F.col("factor")
    own = (F.col("left") + TRUST * SCALE) / (expected * F.col("days") + TRUST * SCALE)
    profile = (past.withColumn("level", level).join(F.broadcast(network), "weekday")
               .select("station_id", "weekday", (expected * own).alias("expected")))
    last = first + dt.timedelta(days - 1)
    ahead = valid_only(stations_valid).select("station_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return (ahead.withColumn("weekday", F.weekday("day")).join(profile, ["station_id", "weekday"], "left")
            .select("station_id", "day", F.coalesce("expected", F.lit(0.0)).alias("forecast_departures")))


def forecast_error(forecast: DataFrame, departures: DataFrame, repeat_days: int = REPEAT_DAYS) -> DataFrame:
    """One row: departures on the forecast days, the squared error of the forecast and that of
    repeating each station's departures of `repeat_days` days before."""
    seen = departures.select("station_id", "day", F.col("departures").alias("real"))
    earlier = departures.select("station_id", F.date_add("day", repeat_days).alias("day"), F.col("departures").alias("repeated"))
    real, repeated = F.coalesce("real", F.lit(0)), F.coalesce("repeated", F.lit(0))
    return (forecast.join(seen, ["station_id", "day"], "left").join(earlier, ["station_id", "day"], "left")
            .agg(F.coalesce(F.sum(real), F.lit(0)).alias("departures"), F.sum(F.pow(F.col("forecast_departures") - real, 2)).alias("squared_error"),
                 F.sum(F.pow(repeated - real, 2).cast("double")).alias("repeat_squared_error")))


def station_demand_forecast(spark: SparkSession, tables_dir: str, first: dt.date = FORECAST_FROM, days: int = FORECAST_DAYS,
                            as_of=AS_OF, work_root: str | None = None) -> DataFrame:
    """Departures to expect per station and day of the coming month.

    The store's `forecast_errors` compares the forecast with a plain repeat: for the days just
    before `first`, forecast as if they lay ahead, and for the forecast days once they are over.
    """
    tables = validated(spark, tables_dir, as_of)
    store = TableStore(spark, work_root or new_work_dir(spark, "demand-forecast"))
    flow = daily_flow(upsert_rentals(None, tables.rentals, as_of)).select("station_id", "day", "departures")
    flow = store.append("station_departures", flow, "latest")
    stations = store.append("stations", tables.stations.select("station_id", "dq_status"), "latest")
    forecast = store.append("demand_forecast", forecast_departures(flow, stations, first, days), "latest")
    rehearsed = first - dt.timedelta(days)
    errors = [forecast_error(f, flow).select(F.lit(start).alias("first_day"), "*")
              for start, f in [(rehearsed, forecast_departures(flow, stations, rehearsed, days)), (first, forecast)]]
    store.append("forecast_errors", errors[0].unionByName(errors[1]), "latest")
    return forecast
