"""Operational reports over the validated and curated layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions.ratio import money, pct, round2
from spokeline.functions.timeutil import date_lit, wall_clock_lit
from spokeline.operators.curated_views import finished_trip_positions
from spokeline.operators.quality import valid_only
from spokeline.operators import validate as v
from spokeline.plans.curated import upsert_rentals
from spokeline.plans.kpi import ACTIVE_WINDOW_DAYS, unhealthy_reason
from spokeline.plans.layers import AS_OF, raw_tables, validated
from spokeline.schemas import FEED_KEYS, FEED_TABLES


def daily_flow(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day from VALID fact rows."""
    f = valid_only(fact)
    dep = (f.filter(F.col("start_station_id").isNotNull() & F.col("start_time").isNotNull())
           .select(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("day"),
                   F.lit(1).alias("d"), F.lit(0).alias("a")))
    arr = (f.filter(F.col("end_station_id").isNotNull() & F.col("end_time").isNotNull())
           .select(F.col("end_station_id").alias("station_id"), F.to_date("end_time").alias("day"),
                   F.lit(0).alias("d"), F.lit(1).alias("a")))
    # One aggregation over both event kinds: a single shuffle on (station, day).
    return (dep.unionByName(arr).groupBy("station_id", "day")
            .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def rider_activity(fact: DataFrame, users_valid: DataFrame, as_of=AS_OF,
                   days: int = ACTIVE_WINDOW_DAYS) -> DataFrame:
    since = wall_clock_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    per_user = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        round2(F.sum(money(F.col("price")))).alias("total_spend"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count_if(F.col("is_flagged")).alias("flagged_rentals"),
        F.max(F.when(F.col("start_time") >= since, F.lit(True)).otherwise(F.lit(False))).alias("active_30d"),
    )
    riders = valid_only(users_valid).select("user_id")
    return riders.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        "total_spend", "first_start", "last_start",
        F.coalesce("flagged_rentals", F.lit(0)).cast("bigint").alias("flagged_rentals"),
        F.coalesce("active_30d", F.lit(False)).alias("active_30d"),
    )


def maintenance_queue(bikes_valid: DataFrame, as_of=AS_OF) -> DataFrame:
    reasons = F.array_compact(F.array(
        F.when(F.col("low_battery_flag") == 1, F.lit("LOW_BATTERY")),
        F.when(F.col("high_usage_flag") == 1, F.lit("HIGH_USAGE")),
        F.when(F.col("service_overdue_flag") == 1, F.lit("SERVICE_OVERDUE")),
        F.when(F.col("firmware_issue_flag") == 1, F.lit("FIRMWARE_ISSUE")),
    ))
    return (valid_only(bikes_valid)
            .select("bike_id", "bike_type", "status", reasons.alias("reasons"),
                    F.datediff(date_lit(as_of), F.col("last_service_date")).alias("days_since_service"))
            .filter(F.size("reasons") > 0))


def anomaly_rate_by_station(fact: DataFrame, stations_valid: DataFrame) -> DataFrame:
    per = fact.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("is_flagged")).alias("flagged"))
    st = stations_valid.select(F.col("station_id").alias("start_station_id"), "station_name", "city_zone")
    return per.join(st, "start_station_id", "left").select(
        "start_station_id", "station_name", "city_zone", "rentals", "flagged",
        pct(F.col("flagged"), F.col("rentals")).alias("flagged_pct"))


def revenue_by_zone_month(fact: DataFrame, stations_valid: DataFrame) -> DataFrame:
    """Aggregate per (start station, month) first, then attach zones: the station join
    sees one row per station and month, not one per rental."""
    per = (valid_only(fact).filter(F.col("start_time").isNotNull())
           .groupBy("start_station_id", F.trunc(F.to_date("start_time"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("rentals"), F.sum(money(F.col("price"))).alias("revenue"),
                F.count("price").alias("__priced")))
    st = stations_valid.select(F.col("station_id").alias("start_station_id"), "city_zone")
    return (per.join(st, "start_station_id", "left")
            .groupBy("city_zone", "month")
            .agg(F.sum("rentals").cast("bigint").alias("rentals"),
                 F.sum("revenue").alias("revenue"), F.sum("__priced").alias("__priced"))
            .select("city_zone", "month", "rentals",
                    F.when(F.col("__priced") > 0, round2(F.col("revenue"))).alias("revenue")))


def corporate_revenue(fact: DataFrame, users_valid: DataFrame) -> DataFrame:
    corp = users_valid.filter(F.col("corporate_id").isNotNull()).select("user_id", "corporate_id")
    per_user = (valid_only(fact).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("rentals"), F.sum(money(F.col("price"))).alias("revenue"),
                     F.count("price").alias("__priced")))
    return (per_user.join(corp, "user_id")
            .groupBy("corporate_id")
            .agg(F.count(F.lit(1)).alias("riders"), F.sum("rentals").cast("bigint").alias("rentals"),
                 F.sum("revenue").alias("revenue"), F.sum("__priced").alias("__priced"))
            .select("corporate_id", "riders", "rentals",
                    F.when(F.col("__priced") > 0, round2(F.col("revenue"))).alias("revenue")))


def quality_report(layer: v.Validated) -> DataFrame:
    parts = [
        layer.stations.select(F.lit("stations_valid").alias("table_name"), "dq_status", "dq_reason"),
        layer.bikes.select(F.lit("bikes_valid").alias("table_name"), "dq_status", "dq_reason"),
        layer.users.select(F.lit("users_valid").alias("table_name"), "dq_status", "dq_reason"),
        layer.rentals.select(F.lit("rentals_valid").alias("table_name"), "dq_status",
                             F.lit(None).cast("string").alias("dq_reason")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name", "dq_status", "dq_reason").agg(F.count(F.lit(1)).alias("row_count"))


def quality_exceptions(raw_rentals: DataFrame, layer: v.Validated) -> DataFrame:
    """Invalid parent rows, and every reason a rental was lost or flagged by validation."""
    def invalid(df, key, name):
        return (df.filter(F.col("dq_status") == F.lit("INVALID"))
                .select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "dq_reason"))

    deduped = v.dedup_rentals(raw_rentals).select(
        "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id")

    def status_of(df, key, alias):
        return df.select(F.col(key).alias(f"__{alias}_k"), F.col("dq_status").alias(f"__{alias}_s"))

    r = deduped
    for col, df, key, alias in [("user_id", layer.users, "user_id", "u"),
                                ("bike_id", layer.bikes, "bike_id", "b"),
                                ("start_station_id", layer.stations, "station_id", "s"),
                                ("end_station_id", layer.stations, "station_id", "e")]:
        p = status_of(df, key, alias)
        r = r.join(p, r[col] == p[f"__{alias}_k"], "left")

    def missing(alias):
        return F.col(f"__{alias}_k").isNull()

    def bad(alias):
        return F.col(f"__{alias}_s") == F.lit("INVALID")

    reasons = F.array_compact(F.array(
        F.when(F.col("rental_id").isNull(), F.lit("MISSING_ID")),
        F.when(missing("u"), F.lit("MISSING_USER")),
        F.when(missing("b"), F.lit("MISSING_BIKE")),
        F.when(missing("s"), F.lit("MISSING_START_STATION")),
        F.when(missing("e"), F.lit("MISSING_END_STATION")),
        F.when(bad("u"), F.lit("INVALID_USER")),
        F.when(bad("b"), F.lit("INVALID_BIKE")),
        F.when(bad("s"), F.lit("INVALID_START_STATION")),
    ))
    rental_rows = r.select(F.lit("rentals").alias("table_name"), F.col("rental_id").alias("record_id"),
                           F.explode(reasons).alias("dq_reason"))
    invalid_rentals = (layer.rentals.filter(F.col("dq_status") == F.lit("INVALID"))
                       .select(F.lit("rentals").alias("table_name"), F.col("rental_id").alias("record_id"),
                               F.lit("INVALID_RENTAL").alias("dq_reason")))
    return (invalid(layer.stations, "station_id", "stations_valid")
            .unionByName(invalid(layer.bikes, "bike_id", "bikes_valid"))
            .unionByName(invalid(layer.users, "user_id", "users_valid"))
            .unionByName(rental_rows).unionByName(invalid_rentals))


def impossible_station_coordinates(stations_valid: DataFrame) -> DataFrame:
    return (valid_only(stations_valid)
            .filter(~F.col("latitude").between(-90.0, 90.0) | ~F.col("longitude").between(-180.0, 180.0))
            .select("station_id", "latitude", "longitude"))


def resend_report(raw: DataFrame, feed: str, key: str) -> DataFrame:
    """Rows, keys re-sent from earlier loads, keys repeated within the load, exact copies
    and NULL keys, per load of one raw table.

    A key is re-sent at a load when its first load is earlier: one aggregation finds each
    key's first load, so no load is compared with every earlier one.
    """
    cols = raw.columns
    per_load = raw.groupBy("_load_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"))
    distinct_rows = (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
                     .groupBy("_load_timestamp").agg(F.count(F.lit(1)).alias("__distinct")))
    key_load = (raw.filter(F.col(key).isNotNull())
                .groupBy(key, "_load_timestamp").agg(F.count(F.lit(1)).alias("__n")))
    first = F.min("_load_timestamp").over(Window.partitionBy(key))
    key_stats = (key_load.withColumn("__first", first)
                 .groupBy("_load_timestamp").agg(
                     F.count_if(F.col("__first") < F.col("_load_timestamp")).alias("resent_keys"),
                     F.count_if(F.col("__n") > 1).alias("repeated_keys")))
    return (per_load.join(distinct_rows, "_load_timestamp", "left")
            .join(key_stats, "_load_timestamp", "left")
            .select(F.lit(feed).alias("feed"), F.col("_load_timestamp").alias("load_time"), "rows",
                    F.coalesce("resent_keys", F.lit(0)).cast("bigint").alias("resent_keys"),
                    F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
                    (F.col("rows") - F.col("__distinct")).alias("exact_copies"),
                    "null_keys"))


def late_arrivals(raw_rentals: DataFrame) -> DataFrame:
    """Per load, raw rentals whose start precedes the previous load (they could have come
    with it). The load list is tiny; each row looks up its previous load by a join on
    its own load time."""
    loads = raw_rentals.select("_load_timestamp").distinct()
    prev = loads.withColumn("__prev", F.lag("_load_timestamp").over(Window.orderBy("_load_timestamp")))
    start = v.type_rentals(raw_rentals).select("_load_timestamp", "start_time")
    # The load list has one row per load, a few hundred even after decades of monthly
    # loads, so it is broadcast.
    j = start.join(F.broadcast(prev), "_load_timestamp")
    # Zone-less starts are read as UTC wall-clock times.
    st = F.make_timestamp(F.year("start_time"), F.month("start_time"), F.dayofmonth("start_time"),
                          F.hour("start_time"), F.minute("start_time"),
                          F.date_part(F.lit("SECOND"), F.col("start_time")), F.lit("UTC"))
    late = st.isNotNull() & F.col("__prev").isNotNull() & (st < F.col("__prev"))
    days = F.floor((F.unix_micros("_load_timestamp") - F.unix_micros(st)) / F.lit(86_400_000_000))
    return j.groupBy(F.col("_load_timestamp").alias("load_time")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, days)).cast("bigint").alias("max_late_days"),
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Departures and arrivals per station, weekday (1 = Sunday) and hour of day."""
    f = valid_only(fact)
    dep = (f.filter(F.col("start_station_id").isNotNull() & F.col("start_time").isNotNull())
           .select(F.col("start_station_id").alias("station_id"),
                   F.dayofweek("start_time").alias("weekday"), F.hour("start_time").alias("hour"),
                   F.lit(1).alias("d"), F.lit(0).alias("a")))
    arr = (f.filter(F.col("end_station_id").isNotNull() & F.col("end_time").isNotNull())
           .select(F.col("end_station_id").alias("station_id"),
                   F.dayofweek("end_time").alias("weekday"), F.hour("end_time").alias("hour"),
                   F.lit(0).alias("d"), F.lit(1).alias("a")))
    return (dep.unionByName(arr).groupBy("station_id", "weekday", "hour")
            .agg(F.sum("d").cast("bigint").alias("departures"),
                 F.sum("a").cast("bigint").alias("arrivals")))


def bike_utilization(fact: DataFrame) -> DataFrame:
    """Per bike and start day over VALID fact rows: trips, minutes ridden, kilometres."""
    return (valid_only(fact).filter(F.col("start_time").isNotNull())
            .groupBy("bike_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.round(F.sum(F.when(F.col("duration_sec") > 0, F.col("duration_sec"))) / 60.0, 2)
                 .alias("ride_minutes"),
                 F.round(F.sum(F.when(F.col("distance_km") >= 0, F.col("distance_km").cast("decimal(38,6)"))), 3)
                 .cast("double").alias("distance_km")))


def cohort_retention(fact: DataFrame, users_valid: DataFrame) -> DataFrame:
    """Valid riders by registration month, and how many rode in each later month.

    Rides reduce to distinct (rider, month) pairs before the rider join, so the join
    sees at most one row per rider and month.
    """
    riders = (valid_only(users_valid).filter(F.col("registration_date").isNotNull())
              .select("user_id", F.trunc("registration_date", "month").alias("cohort_month")))
    sizes = riders.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (fact.filter(F.col("start_time").isNotNull())
              .select("user_id", F.trunc(F.to_date("start_time"), "month").alias("activity_month"))
              .distinct())
    per = (active.join(riders, "user_id")
           .filter(F.col("activity_month") >= F.col("cohort_month"))
           .groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_riders")))
    return (per.join(sizes, "cohort_month")
            .select("cohort_month", "activity_month",
                    F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_size", "active_riders",
                    pct(F.col("active_riders"), F.col("cohort_size")).alias("retention_pct")))


# Jobs over the tables in a folder.

def _fact_and_layer(spark, tables_dir, as_of):
    layer = validated(spark, tables_dir, as_of)
    return upsert_rentals(None, layer.rentals, as_of), layer


def station_daily_flow(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Departures, arrivals and net bike flow per station and day, for rebalancing."""
    fact, _ = _fact_and_layer(spark, tables_dir, as_of)
    return daily_flow(fact)


def bike_last_location(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The end station of each bike's last finished valid trip."""
    fact, _ = _fact_and_layer(spark, tables_dir, as_of)
    return finished_trip_positions(fact, as_of)


def rider_activity_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per valid rider: rentals, spend, first and last ride, flagged rides, recent activity."""
    fact, layer = _fact_and_layer(spark, tables_dir, as_of)
    return rider_activity(fact, layer.users, as_of)


def fleet_health_breakdown(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Valid bikes per type by the first fleet-health test they fail."""
    bikes = v.validate_bikes(raw_tables(spark, tables_dir).bikes(), as_of)
    return (valid_only(bikes).groupBy("bike_type", unhealthy_reason(as_of).alias("health_reason"))
            .agg(F.count(F.lit(1)).alias("bikes")))


def fleet_maintenance_queue(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Valid bikes that need work, with every reason and days since last service."""
    return maintenance_queue(v.validate_bikes(raw_tables(spark, tables_dir).bikes(), as_of), as_of)


def anomaly_rate_by_start_station(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Flagged-trip rate per start station in the curated fact."""
    fact, layer = _fact_and_layer(spark, tables_dir, as_of)
    return anomaly_rate_by_station(fact, layer.stations)


def revenue_by_city_zone_month(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rentals and revenue per start-station city zone and calendar month."""
    fact, layer = _fact_and_layer(spark, tables_dir, as_of)
    return revenue_by_zone_month(fact, layer.stations)


def corporate_rider_revenue(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rentals, riders and revenue per corporate account."""
    fact, layer = _fact_and_layer(spark, tables_dir, as_of)
    return corporate_revenue(fact, layer.users)


def dq_report(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Row counts of the four validated tables by quality status and reason."""
    return quality_report(validated(spark, tables_dir, as_of))


def dq_exceptions(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every invalid record and every rental lost or flagged by validation, with reasons."""
    raw = raw_tables(spark, tables_dir)
    return quality_exceptions(raw.rentals(), validated(spark, tables_dir, as_of, raw=raw))


def stations_geo_out_of_range(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Valid stations whose coordinates are impossible, for correction at the source."""
    return impossible_station_coordinates(
        v.validate_stations(raw_tables(spark, tables_dir).stations(), as_of))


def duplicate_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and load: rows, re-sent keys, keys repeated in the load, exact copies."""
    raw = raw_tables(spark, tables_dir)
    out = None
    for feed, table in FEED_TABLES.items():
        part = resend_report(raw.table(table), feed, FEED_KEYS[feed])
        out = part if out is None else out.unionByName(part)
    return out


def late_rental_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, how many raw rentals arrived after an earlier load could have carried them."""
    return late_arrivals(raw_tables(spark, tables_dir).rentals())


def station_hourly_demand(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Departures and arrivals per station by weekday and hour, to schedule rebalancing."""
    fact, _ = _fact_and_layer(spark, tables_dir, as_of)
    return hourly_demand(fact)


def bike_utilization_daily(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Trips, minutes ridden and kilometres per bike and day, for fleet sizing."""
    fact, _ = _fact_and_layer(spark, tables_dir, as_of)
    return bike_utilization(fact)


def rider_cohort_retention(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Riders by registration-month cohort and the share riding in each later month."""
    fact, layer = _fact_and_layer(spark, tables_dir, as_of)
    return cohort_retention(fact, layer.users)
