"""Rider history (type 2) across loads, and reads of it through role policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.functions import clean, parse
from spokeline.functions.timeutil import utc_date_of
from spokeline.operators.governance import mask_columns, rows_matching_role
from spokeline.operators.scd2 import scd2_from_states
from spokeline.plans.curated import upsert_rentals
from spokeline.plans.layers import AS_OF, raw_tables, validated

HISTORY_COLUMNS = ["user_id", "email", "city", "start_date", "end_date", "is_current"]


def user_states_per_load(raw_users: DataFrame) -> DataFrame:
    """Each rider's validated email and city as of every load that carried a record of it.

    The record a load makes current is the best record received so far, ordered by
    registration date (NULLs last), then load, file and row. The best record within one
    load is found by an aggregation (pre-aggregated before the shuffle, so a rider with
    huge numbers of records costs no more than a few rows per load), then a running
    maximum over that rider's loads gives the best record up to each load.
    """
    rank = F.struct(
        parse.to_date(F.col("registration_date")).alias("reg"),
        F.col("_load_timestamp").alias("load"),
        F.col("_metadata_filename").alias("file"),
        F.col("_metadata_file_row_number").alias("row"),
        clean.clean_email(F.col("email")).alias("email"),
        F.col("city").alias("city"),
    )
    per_load = (raw_users.filter(F.col("user_id").isNotNull())
                .groupBy("user_id", "_load_timestamp").agg(F.max(rank).alias("best")))
    running = Window.partitionBy("user_id").orderBy("_load_timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_load.select(
        "user_id", "_load_timestamp",
        utc_date_of(F.col("_load_timestamp")).alias("step_date"),
        F.max("best").over(running).alias("best"),
    ).select("user_id", "_load_timestamp", "step_date", F.col("best")["email"].alias("email"),
             F.col("best")["city"].alias("city"))


def user_history(raw_users: DataFrame, null_safe: bool = False) -> DataFrame:
    """Type-2 history of each rider's email and city, one current row per rider. Whether a value
    that appears or vanishes is a change is up to `null_safe`."""
    return scd2_from_states(user_states_per_load(raw_users), "user_id", ["email", "city"],
                            order_col="_load_timestamp", null_safe=null_safe).select(
        HISTORY_COLUMNS)


def history_as_seen_by(history: DataFrame, role: str, bypass: tuple[str, ...] = ()) -> DataFrame:
    """Rows for the role's city only, all for roles in `bypass`; email clear only for the admin role."""
    return mask_columns(rows_matching_role(history, "city", role, bypass), ["email"], role)


def attach_history(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each rental with the rider's email and city on the ride's start date.

    History rows per rider are few (one per change), so the join on user_id is an equi
    join with the date interval checked after it.
    """
    h = history.select(F.col("user_id").alias("__u"), "start_date", "end_date",
                       F.col("email").alias("email_at_start"), F.col("city").alias("city_at_start"))
    day = F.to_date("start_time")
    cond = ((fact["user_id"] == h["__u"]) & fact["start_time"].isNotNull()
            & (h["start_date"] <= day) & (h["end_date"].isNull() | (h["end_date"] > day)))
    return fact.join(h, cond, "left").select(
        "rental_id", "user_id", "start_time", "email_at_start", "city_at_start")


# Jobs over the tables in a folder.

def users_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each rider's email and city across all loads."""
    return user_history(raw_tables(spark, tables_dir).users())


def dim_users_masked(spark: SparkSession, tables_dir: str, role: str = "Marrowgate") -> DataFrame:
    """The rider history as `role` sees it."""
    return history_as_seen_by(users_history_scd2(spark, tables_dir), role)


def rentals_with_user_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Curated rentals with the rider's email and city as recorded on the start date."""
    fact = upsert_rentals(None, validated(spark, tables_dir, as_of).rentals, as_of)
    return attach_history(fact, users_history_scd2(spark, tables_dir))
