"""Merges, anomaly flags, change feeds, history and policies on hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from spokeline.operators.anomaly import apply_anomaly_rules
from spokeline.operators.changes import table_changes
from spokeline.operators.dedup import keep_latest
from spokeline.operators.governance import MASK, mask_columns, rows_matching_role, scope_by_grants
from spokeline.operators.merge import upsert
from spokeline.operators.scd2 import scd2_from_states

D = dt.date


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_upsert_updates_listed_columns_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, s string")
    source = spark.createDataFrame([("a", None, "z"), ("c", 3, "w")], "k string, n int, s string")
    out = upsert(target, source, "k", ["k", "n", "s"], update=["n"])
    # A source NULL overwrites; s is not in the update list; b is untouched; c is new.
    assert rows(out, "k", "n", "s") == [("a", None, "x"), ("b", 2, "y"), ("c", 3, "w")]


def test_upsert_without_target_inserts_with_literals(spark):
    source = spark.createDataFrame([("a", 1)], "k string, n int")
    out = upsert(None, source, "k", ["k", "n", "flag"], update=["n"], insert_values={"flag": F.lit(False)})
    assert rows(out, "k", "n", "flag") == [("a", 1, False)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1)], "k string, n int")
    source = spark.createDataFrame([("a", 5), ("b", 6)], "k string, n int")
    once = upsert(target, source, "k", ["k", "n"], update=["n"])
    twice = upsert(once, source, "k", ["k", "n"], update=["n"])
    assert rows(once, "k", "n") == rows(twice, "k", "n")


def test_anomaly_flags_only_turn_on(spark):
    fact = spark.createDataFrame([
        ("short", 59, 1.0, 5.0, False), ("edge", 60, 1.0, 80.0, False), ("fast", 600, 20.0, 80.1, False),
        ("still", 301, 0.0, 0.0, False), ("still_edge", 300, 0.0, 0.0, False), ("kept", 900, 3.0, 12.0, True),
        ("nulls", None, None, None, False)],
        "id string, duration_sec long, distance_km double, speed_kmh double, is_flagged boolean")
    got = dict(rows(apply_anomaly_rules(fact), "id", "is_flagged"))
    assert got == {"short": True, "edge": False, "fast": True, "still": True, "still_edge": False,
                   "kept": True, "nulls": False}


def test_keep_latest_orders_nulls_last_and_groups_null_keys(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", D(2020, 1, 1), 2), ("a", D(2019, 1, 1), 3),
                                (None, D(2020, 1, 1), 4), (None, D(2021, 1, 1), 5)],
                               "k string, d date, n int")
    out = keep_latest(df, "k", [F.col("d").desc_nulls_last()])
    assert rows(out, "n") == [(2,), (5,)]


def test_change_feed_pairs_null_keys_and_ignores_columns(spark):
    old = spark.createDataFrame([("a", 1, 10), ("b", 2, 20), (None, 3, 30), ("d", None, 40)],
                                "k string, v int, t int")
    new = spark.createDataFrame([("a", 1, 99), ("c", 5, 50), (None, 4, 30), ("d", None, 41)],
                                "k string, v int, t int")
    feed = table_changes(old, new, "k", ignore=["t"])
    got = {(r.change_type, r.k, r.v) for r in feed.collect()}
    assert got == {("DELETE", "b", 2), ("INSERT", "c", 5), ("UPDATE", None, 4)}


def test_history_closes_on_change_and_ignores_nulls(spark):
    states = spark.createDataFrame([
        ("u1", D(2026, 1, 1), "a@x.test", "Rome"),
        ("u1", D(2026, 2, 1), None, "Rome"),        # to NULL: not a change
        ("u1", D(2026, 3, 1), "b@x.test", "Rome"),  # email changed against the current row
        ("u1", D(2026, 4, 1), "b@x.test", "Rome "),  # trailing space counts
        ("u2", D(2026, 1, 1), None, None),
        ("u2", D(2026, 5, 1), "c@x.test", "Oslo"),  # from NULL: not a change
    ], "user_id string, step_date date, email string, city string")
    h = scd2_from_states(states, "user_id", ["email", "city"])
    assert rows(h, "user_id", "email", "city", "start_date", "end_date", "is_current") == [
        ("u1", "a@x.test", "Rome", D(2026, 1, 1), D(2026, 3, 1), False),
        ("u1", "b@x.test", "Rome", D(2026, 3, 1), D(2026, 4, 1), False),
        ("u1", "b@x.test", "Rome ", D(2026, 4, 1), None, True),
        ("u2", None, None, D(2026, 1, 1), None, True),
    ]


def test_masking_and_city_rows(spark):
    # Made-up contact data for the test.
    df = spark.createDataFrame([("u1", "a@x.test", "Rome"), ("u2", None, "rome")], "id string, email string, city string")
    masked = mask_columns(df, ["email"], "ANALYST")
    assert rows(masked, "email") == [(MASK,), (MASK,)]
    assert rows(mask_columns(df, ["email"], "ACCOUNTADMIN"), "email") == rows(df, "email")
    assert rows(rows_matching_role(df, "city", "Rome"), "id") == [("u1",)]


def test_grants_scope_rows(spark):
    df = spark.createDataFrame([("u1", "North", "Rome"), ("u2", "South", "Oslo"), ("u3", None, None)],
                               "id string, region string, city string")
    grants = spark.createDataFrame([
        ("R1", "region", "North"), ("R1", "region", "North"), ("R1", "city", "oslo"),
        ("R2", "city", "*"), ("R3", "region", None), ("R4", "city_zone", "*")],
        "role string, scope string, value string")
    scopes = {"region": "region", "city": "city"}
    assert rows(scope_by_grants(df, grants, "R1", scopes), "id") == [("u1",)]
    assert rows(scope_by_grants(df, grants, "R2", scopes), "id") == [("u1",), ("u2",), ("u3",)]
    assert rows(scope_by_grants(df, grants, "R3", scopes), "id") == []
    assert rows(scope_by_grants(df, grants, "R4", scopes), "id") == []
    assert rows(scope_by_grants(df, grants, "nobody", scopes), "id") == []
