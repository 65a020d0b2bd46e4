"""The curated layer: the rentals fact, its anomaly flags, dimensions and audit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.timeutil import instant_lit
from spokeline.operators.anomaly import apply_anomaly_rules
from spokeline.operators.audit import audit_count
from spokeline.operators.changes import table_changes
from spokeline.operators.dimensions import (bike_dimension_rows, station_dimension_rows,
                                            upsert_dimension)
from spokeline.operators.merge import upsert
from spokeline.operators.validate import validate_bikes, validate_stations
from spokeline.plans.layers import AS_OF, CUT, raw_tables, validated

FACT_COLUMNS = [
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
    "end_time", "duration_sec", "distance_km", "price", "channel", "speed_kmh",
    "ultra_short_trip_flag", "unrealistic_speed_flag", "dq_status", "ingestion_ts",
    "is_flagged",
]
# What a full upsert from validated rentals refreshes on a known rental.
FULL_UPDATE = ["price", "duration_sec", "distance_km", "speed_kmh", "ultra_short_trip_flag",
               "unrealistic_speed_flag", "dq_status", "ingestion_ts"]
# What the incremental change merge refreshes on a known rental.
CHANGE_UPDATE = ["price", "duration_sec"]
# Columns a change feed comparison ignores: run time and load lineage.
RENTAL_CHANGE_IGNORE = ["validated_at", "_load_timestamp"]


def fact_source(rentals_valid: DataFrame, as_of) -> DataFrame:
    """Validated rentals shaped as fact rows; NULL keys are reported elsewhere, not merged."""
    return (rentals_valid.filter(F.col("rental_id").isNotNull())
            .select(*[c for c in FACT_COLUMNS if c in rentals_valid.columns])
            .withColumn("ingestion_ts", instant_lit(as_of)))


def upsert_rentals(fact: DataFrame | None, rentals_valid: DataFrame, as_of=AS_OF,
                   update=FULL_UPDATE) -> DataFrame:
    """Merge validated rentals into the fact, then flag anomalies in the same projection."""
    merged = upsert(fact, fact_source(rentals_valid, as_of), "rental_id", FACT_COLUMNS,
                    update=update, insert_values={"ingestion_ts": instant_lit(as_of),
                                                  "is_flagged": F.lit(False)})
    return apply_anomaly_rules(merged)


def rental_changes(old_valid: DataFrame, new_valid: DataFrame) -> DataFrame:
    """Inserted and updated validated rentals with a key; deletions are not merged."""
    return (table_changes(old_valid, new_valid, "rental_id", ignore=RENTAL_CHANGE_IGNORE)
            .filter(F.col("change_type").isin("INSERT", "UPDATE") & F.col("rental_id").isNotNull()))


def apply_rental_changes(fact: DataFrame | None, changes: DataFrame, as_of=AS_OF,
                         update=CHANGE_UPDATE) -> DataFrame:
    """Merge a change batch: known rentals take only `update` columns; new ones are inserted."""
    merged = upsert(fact, changes.drop("change_type").withColumn("ingestion_ts", instant_lit(as_of)),
                   "rental_id", FACT_COLUMNS, update=update,
                   insert_values={"ingestion_ts": instant_lit(as_of), "is_flagged": F.lit(False)})
    return apply_anomaly_rules(merged)


def rentals_final(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Initial curated fact: every validated rental inserted, then anomaly flags applied."""
    return upsert_rentals(None, validated(spark, tables_dir, as_of).rentals, as_of)


def rentals_after_changes(spark: SparkSession, tables_dir: str, cut=CUT,
                          as_of=AS_OF) -> DataFrame:
    """Fact built from loads before `cut`, then the change feed of the later loads applied."""
    old_valid = validated(spark, tables_dir, as_of, before=cut).rentals
    new_valid = validated(spark, tables_dir, as_of).rentals
    old_fact = upsert_rentals(None, old_valid, as_of)
    return apply_rental_changes(old_fact, rental_changes(old_valid, new_valid), as_of)


def dim_bikes(spark: SparkSession, tables_dir: str, as_of=AS_OF,
              current: DataFrame | None = None) -> DataFrame:
    """Bike dimension upserted from valid bikes (into `current` when given)."""
    rows = bike_dimension_rows(validate_bikes(raw_tables(spark, tables_dir).bikes(), as_of))
    return upsert_dimension(current, rows, "bike_id")


def dim_stations(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                 current: DataFrame | None = None) -> DataFrame:
    """Station dimension upserted from valid stations (into `current` when given)."""
    rows = station_dimension_rows(validate_stations(raw_tables(spark, tables_dir).stations(), as_of))
    return upsert_dimension(current, rows, "station_id")


def audit_rentals_final(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The audit row logged after a load of the curated fact."""
    return audit_count(rentals_final(spark, tables_dir, as_of), "RENTALS_FINAL", as_of)
