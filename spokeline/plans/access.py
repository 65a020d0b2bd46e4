"""What each role can read: rows through grants and the row policy, and personal data."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.operators.governance import CLEAR_ROLES
from spokeline.plans.governed import STATION_SCOPES, USER_SCOPES
from spokeline.plans.history import user_history
from spokeline.plans.layers import AS_OF, raw_tables


def granted_rows(df: DataFrame, grants: DataFrame, scopes: Mapping[str, str], wildcard: str = "*") -> DataFrame:
    """How many rows of `df` each role sees through its grants: role, n. Roles that see none are absent.

    Rows are counted per combination of the columns in scope first, so that grants meet counts
    instead of rows. A combination reached through several grants counts once.
    """
    columns = list(dict.fromkeys(scopes.values()))
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    own = grants.filter(F.col("scope").isin(*scopes)).select("role", "scope", "value").distinct()
    everything = own.filter(F.col("value") == wildcard).select("role").distinct()
    reached = [counts.join(own.filter(F.col("scope") == scope).select("role", F.col("value").alias(column)), column)
               .select("role", *columns, "n") for scope, column in scopes.items()]
    some = reduce(DataFrame.unionByName, reached).distinct().join(everything, "role", "left_anti")
    return (some.groupBy("role").agg(F.sum("n").alias("n"))
            .unionByName(everything.withColumn("n", df.agg(F.count(F.lit(1))).scalar())))


def access_by_role(users: DataFrame, stations: DataFrame, history: DataFrame, grants: DataFrame,
                   exempt: Collection[str] = CLEAR_ROLES, clear_roles: Collection[str] = CLEAR_ROLES) -> DataFrame:
    """One row per role with a grant or exempt from all policies, with the rows that it can read."""
    spark = users.sparkSession
    roles = grants.select("role").union(spark.createDataFrame([(r,) for r in exempt], "role string")).distinct()
    free = F.col("role").isin(*exempt)
    seen = {
        "riders": (users, granted_rows(users, grants, USER_SCOPES)),
        "stations": (stations, granted_rows(stations, grants, STATION_SCOPES)),
        "history_rows": (history, history.groupBy(F.col("city").alias("role")).agg(F.count(F.lit(1)).alias("n"))),
    }
    for name, (df, visible) in seen.items():
        roles = roles.join(visible.withColumnRenamed("n", name), "role", "left").withColumn(
            name, F.when(free, df.agg(F.count(F.lit(1))).scalar()).otherwise(F.coalesce(name, F.lit(0))).cast("bigint"))
    return roles.withColumn("clear_pii", F.col("role").isin(*clear_roles))


def role_access_review(spark: SparkSession, tables_dir: str, exempt: Collection[str] = CLEAR_ROLES, as_of=AS_OF) -> DataFrame:
    """How many riders, stations and history rows each role can read, and whether personal data is clear."""
    raw = raw_tables(spark, tables_dir)
    return access_by_role(v.validate_users(raw.users(), as_of), v.validate_stations(raw.stations(), as_of),
                          user_history(raw.users()), raw.role_grants(), exempt)
