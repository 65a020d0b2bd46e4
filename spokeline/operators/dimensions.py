"""Current-state dimensions built from validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.operators.merge import upsert
from spokeline.operators.quality import valid_only

BIKE_DIM_COLUMNS = ["bike_id", "bike_type", "status", "battery_level", "is_active"]
STATION_DIM_COLUMNS = ["station_id", "station_name", "city_zone", "capacity", "is_active"]


def bike_dimension_rows(bikes_valid: DataFrame) -> DataFrame:
    return valid_only(bikes_valid).select(
        "bike_id", "bike_type", "status",
        F.round("battery_level", 0).cast("bigint").alias("battery_level"),
        (F.col("status") == F.lit("ACTIVE")).alias("is_active"),
    )


def station_dimension_rows(stations_valid: DataFrame) -> DataFrame:
    return valid_only(stations_valid).select(
        "station_id", "station_name", "city_zone", "capacity",
        (F.col("status") == F.lit("ACTIVE")).alias("is_active"),
    )


def upsert_dimension(target: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """Upsert current-state rows by key: every attribute takes the newest value."""
    cols = rows.columns
    return upsert(target, rows, key, cols, update=[c for c in cols if c != key])
