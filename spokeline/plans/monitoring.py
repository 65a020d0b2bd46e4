"""Quality of deliveries, and what stricter rules would change."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions import clean
from spokeline.functions.ratio import pct
from spokeline.operators import validate as v
from spokeline.operators.quality import valid_only
from spokeline.plans.history import user_history
from spokeline.plans.kpi import fleet_health
from spokeline.plans.layers import AS_OF, raw_tables
from spokeline.plans.risk import repeated_short_trips, unrealistic_trip
from spokeline.session import new_work_dir
from spokeline.sources.raw import RawTables
from spokeline.sources.store import TableStore

LINEAGE = ("_load_timestamp", "_metadata_filename", "_metadata_file_row_number")


def labelled_records(raw: RawTables, as_of=AS_OF) -> DataFrame:
    """Every received record with its feed and the first rule that it fails by itself.

    Records are told apart by file and row, so one that was loaded twice counts once.
    """
    labels = {"stations": v.label_stations, "bikes": v.label_bikes, "users": v.label_users}
    feeds = [label(v.TYPERS[feed](raw.raw(feed)), as_of, extras=LINEAGE).select(F.lit(feed).alias("feed"), "dq_reason", *LINEAGE)
             for feed, label in labels.items()]
    rentals = v.label_rentals(v.type_rentals(raw.rentals()), as_of, extras=LINEAGE[1:])
    reason = F.when(F.col("rental_id").isNull(), "MISSING_ID").when(F.col("dq_status") == "INVALID", "INVALID_RENTAL").otherwise("OK")
    feeds.append(rentals.select(F.lit("rentals").alias("feed"), reason.alias("dq_reason"), *LINEAGE))
    return reduce(DataFrame.unionByName, feeds).dropDuplicates(["feed", *LINEAGE[1:]])


def quality_by_load(records: DataFrame) -> DataFrame:
    """Records per feed, load and rule, and their share of the load."""
    counts = records.groupBy("feed", F.col("_load_timestamp").alias("load_time"), "dq_reason").agg(F.count(F.lit(1)).alias("records"))
    whole = F.sum("records").over(Window.partitionBy("feed", "load_time"))
    return counts.withColumn("record_pct", pct(F.col("records"), whole))


def dq_monitor_by_load(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per feed and load, how many received records fail which rule."""
    return quality_by_load(labelled_records(raw_tables(spark, tables_dir), as_of))


@dataclass(frozen=True)
class RuleSet:
    """Rules that can be made stricter, as they are in force by default."""

    check_geo_range: bool = False
    bike_statuses: dict[str, list[str]] = field(default_factory=lambda: clean.BIKE_STATUS)
    null_safe_history: bool = False
    short_trips_within_hours: int | None = None
    max_distance_km: float | None = None


CURRENT = RuleSet()
PROPOSED = RuleSet(check_geo_range=True, bike_statuses={**clean.BIKE_STATUS, "ACTIVE": [*clean.BIKE_STATUS["ACTIVE"], "in_use"]},
                   null_safe_history=True, short_trips_within_hours=24, max_distance_km=100)


def rule_measures(raw: RawTables, rules: RuleSet, as_of=AS_OF) -> DataFrame:
    """What a set of rules finds in the raw tables: one row per measure, with its value.

    Validated rentals are written once, with the columns in use, as two measures read them.
    """
    stations = v.validate_stations(raw.stations(), as_of, rules.check_geo_range)
    bikes = v.validate_bikes(raw.bikes(), as_of, statuses=rules.bike_statuses)
    rentals = v.validate_rentals(raw.rentals(), v.validate_users(raw.users(), as_of), bikes, stations, as_of)
    rentals = TableStore(raw.spark, new_work_dir(raw.spark, "rule-measures")).write_version(
        "rentals", rentals.select("rental_id", "user_id", "start_time", "duration_sec", "distance_km", "speed_kmh"), 1)
    count = lambda df: df.agg(F.count(F.lit(1)).alias("value"))
    found = {
        "valid_stations": count(valid_only(stations)),
        "validated_rentals": count(rentals),
        "healthy_bikes": fleet_health(bikes, as_of).select(F.col("healthy_bikes").alias("value")),
        "history_rows": count(user_history(raw.users(), rules.null_safe_history)),
        "repeated_short_trips": count(repeated_short_trips(rentals, within_hours=rules.short_trips_within_hours)),
        "unrealistic_trips": count(rentals.filter(unrealistic_trip(rules.max_distance_km))),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("measure"), "value") for name, df in found.items()])


def rule_change_impact(spark: SparkSession, tables_dir: str, current: RuleSet = CURRENT, proposed: RuleSet = PROPOSED, as_of=AS_OF) -> DataFrame:
    """What stricter rules would change in the validated tables, history, fleet health and flagged trips."""
    raw = raw_tables(spark, tables_dir)
    before, after = (rule_measures(raw, rules, as_of).withColumnRenamed("value", name) for rules, name in ((current, "current_value"), (proposed, "proposed_value")))
    return before.join(after, "measure")
