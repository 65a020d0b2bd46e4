"""Properties: deduplication ignores input order; the upsert is idempotent; flags never clear."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeline.operators.anomaly import apply_anomaly_rules
from spokeline.operators.dedup import keep_latest, lineage_order
from spokeline.operators.merge import upsert

LOAD = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
record = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3)),
                   st.integers(0, 2), st.sampled_from(["f1", "f2"]), st.integers(1, 4))


def _frame(spark, recs):
    rows = [(k, None if d is None else dt.date(2020, 1, 1 + d), LOAD + dt.timedelta(days=l), f, n)
            for k, d, l, f, n in recs]
    return spark.createDataFrame(rows, "k string, d date, _load_timestamp timestamp, "
                                       "_metadata_filename string, _metadata_file_row_number long")


@settings(max_examples=8, deadline=None)
@given(st.lists(record, min_size=1, max_size=12), st.randoms())
def test_dedup_ignores_input_order(spark, recs, rnd):
    shuffled = list(recs)
    rnd.shuffle(shuffled)
    a = keep_latest(_frame(spark, recs), "k", lineage_order(F.col("d")))
    b = keep_latest(_frame(spark, shuffled).repartition(3), "k", lineage_order(F.col("d")))
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.one_of(st.none(), st.integers(-5, 900)),
                          st.one_of(st.none(), st.floats(0, 200, allow_nan=False))), min_size=1, max_size=6,
                unique_by=lambda t: t[0]))
def test_merge_is_idempotent_and_flags_stay(spark, recs):
    src = spark.createDataFrame(recs, "rental_id string, duration_sec long, speed_kmh double").withColumn(
        "distance_km", F.lit(1.0))
    cols = ["rental_id", "duration_sec", "speed_kmh", "distance_km", "is_flagged"]
    once = apply_anomaly_rules(upsert(None, src, "rental_id", cols, ["duration_sec"],
                                      {"is_flagged": F.lit(False)}))
    calm = src.withColumn("duration_sec", F.lit(1000)).withColumn("speed_kmh", F.lit(10.0))
    twice = apply_anomaly_rules(upsert(once, calm, "rental_id", cols, ["duration_sec"],
                                       {"is_flagged": F.lit(False)}))
    before = {r.rental_id: r.is_flagged for r in once.collect()}
    after = {r.rental_id: r.is_flagged for r in twice.collect()}
    assert set(before) == set(after)
    assert all(after[k] or not before[k] for k in before)
    again = apply_anomaly_rules(upsert(twice, calm, "rental_id", cols, ["duration_sec"],
                                       {"is_flagged": F.lit(False)}))
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, twice.select(*cols).collect()))
