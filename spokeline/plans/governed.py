"""Governed reads: masked personal data and rows scoped by role grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.governance import mask_columns, scope_by_grants
from spokeline.plans.layers import AS_OF, raw_tables, validated
from spokeline.operators import validate as v

RIDER_PII = ["email", "phone"]
RENTAL_PII = ["start_gps", "end_gps"]
USER_SCOPES = {"region": "region", "city": "city"}
STATION_SCOPES = {"city_zone": "city_zone"}


def pii_masked_users(spark: SparkSession, tables_dir: str, role: str = "ANALYST_NORTH",
                     as_of=AS_OF) -> DataFrame:
    """Validated riders with email and phone masked for every role but the admin."""
    users = v.validate_users(raw_tables(spark, tables_dir).users(), as_of)
    return mask_columns(users, RIDER_PII, role)


def pii_masked_rentals(spark: SparkSession, tables_dir: str, role: str = "ANALYST_NORTH",
                       as_of=AS_OF) -> DataFrame:
    """Validated rentals with GPS positions masked for every role but the admin."""
    return mask_columns(validated(spark, tables_dir, as_of).rentals, RENTAL_PII, role)


def users_scoped_by_grants(spark: SparkSession, tables_dir: str, role: str = "ANALYST_NORTH",
                           as_of=AS_OF) -> DataFrame:
    """Validated riders visible to `role` through its region and city grants."""
    raw = raw_tables(spark, tables_dir)
    users = v.validate_users(raw.users(), as_of)
    return scope_by_grants(users, raw.role_grants(), role, USER_SCOPES)


def stations_scoped_by_grants(spark: SparkSession, tables_dir: str, role: str = "OPS_ZONE_A",
                              as_of=AS_OF) -> DataFrame:
    """Validated stations visible to `role` through its city-zone grants."""
    raw = raw_tables(spark, tables_dir)
    stations = v.validate_stations(raw.stations(), as_of)
    return scope_by_grants(stations, raw.role_grants(), role, STATION_SCOPES)
