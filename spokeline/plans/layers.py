"""Shared building blocks of the jobs: the raw tables and the validated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators import validate as v
from spokeline.sources.raw import RawTables

AS_OF = v.DEFAULT_AS_OF
# Snapshot boundary used by the change-feed jobs: the last monthly load of 2026.
CUT = "2026-12-01 02:00:00"


def raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def validated(spark: SparkSession, tables_dir: str, as_of=AS_OF, until=None, before=None,
              keep_extras: bool = False, raw: RawTables | None = None) -> v.Validated:
    """All four validated tables, from raw rows cut at a load when asked."""
    raw = raw or raw_tables(spark, tables_dir)
    cut = {"until": until, "before": before}
    return v.validate_all(raw.stations(**cut), raw.bikes(**cut), raw.users(**cut),
                          raw.rentals(**cut), as_of=as_of, keep_extras=keep_extras)


def stations_valid(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Validated stations: cleaned, one row per station, labelled by quality rules."""
    return v.validate_stations(raw_tables(spark, tables_dir).stations(), as_of)


def bikes_valid(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Validated bikes with battery, usage, service and firmware flags."""
    return v.validate_bikes(raw_tables(spark, tables_dir).bikes(), as_of)


def users_valid(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Validated riders: cleaned contact data, age, KYC, student and corporate flags."""
    return v.validate_users(raw_tables(spark, tables_dir).users(), as_of)


def rentals_valid(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Validated rentals: typed, deduplicated, with valid parents, speed and trip flags."""
    return validated(spark, tables_dir, as_of).rentals
