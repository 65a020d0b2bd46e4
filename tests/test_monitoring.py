"""Quality per load and the effect of stricter rules, against plain versions."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.operators.governance import rows_matching_role
from spokeline.plans import monitoring
from spokeline.plans.history import users_history_scd2
from spokeline.plans.layers import validated

FEEDS = {"stations": "station_id", "bikes": "bike_id", "users": "user_id", "rentals": "rental_id"}


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/odd"


def test_each_record_is_judged_by_itself(spark, tables_dir):
    found = {(r.feed, r.load_time, r.dq_reason): (r.records, r.record_pct) for r in monitoring.dq_monitor_by_load(spark, tables_dir).collect()}
    want = Counter()
    validate = {"stations": v.validate_stations, "bikes": v.validate_bikes, "users": v.validate_users}
    for feed, key in FEEDS.items():
        raw = spark.read.parquet(f"{tables_dir}/raw_{feed}.parquet").dropDuplicates(["_metadata_filename", "_metadata_file_row_number"])
        if feed == "rentals":
            rows = v.type_rentals(raw).select(key, "_load_timestamp", ((F.col("end_time") < F.col("start_time")) | (F.col("duration_sec") < 0) | (F.col("distance_km") < 0)).alias("bad")).collect()
            want.update((feed, r._load_timestamp, "MISSING_ID" if r[0] is None else "INVALID_RENTAL" if r.bad else "OK") for r in rows)
            continue
        # A key of its own keeps each record from being replaced by a newer one.
        own = raw.withColumn(key, F.when(F.col(key).isNotNull(), F.concat_ws("|", "_metadata_filename", "_metadata_file_row_number")))
        times = {f"{r[0]}|{r[1]}": r[2] for r in own.select("_metadata_filename", "_metadata_file_row_number", "_load_timestamp").collect()}
        want.update((feed, times[r[0]], r[1]) for r in validate[feed](own).filter(F.col(key).isNotNull()).select(key, "dq_reason").collect())
        want.update((feed, r[0], "MISSING_ID") for r in own.filter(F.col(key).isNull()).select("_load_timestamp").collect())
    totals = Counter()
    for (feed, load, _), n in want.items():
        totals[feed, load] += n
    exact = lambda n, d: float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert found == {k: (n, exact(n, totals[k[:2]])) for k, n in want.items()}


def test_exempt_roles_see_every_row(spark):
    cities = spark.createDataFrame([("A",), ("B",), (None,)], "city string")
    assert rows_matching_role(cities, "city", "A").count() == 1
    assert rows_matching_role(cities, "city", "A", bypass=("A",)).count() == 3


def test_stricter_rules_reach_the_validated_tables(spark, tables_dir):
    # Made-up records: a latitude that no place has, and a bike in use.
    stations = spark.read.parquet(f"{tables_dir}/raw_stations.parquet").limit(1).withColumns(
        {"station_id": F.lit("s"), "station_name": F.lit("n"), "latitude": F.lit("999.0"), "longitude": F.lit("1"), "capacity": F.lit("3")})
    assert [v.validate_stations(stations, check_geo_range=c).first().dq_reason for c in (False, True)] == ["OK", "INVALID_GEO"]
    bikes = spark.read.parquet(f"{tables_dir}/raw_bikes.parquet").limit(1).withColumns({"bike_id": F.lit("b"), "status": F.lit("In_Use")})
    assert [v.validate_bikes(bikes, statuses=r.bike_statuses).first().status for r in (monitoring.CURRENT, monitoring.PROPOSED)] == ["UNKNOWN", "ACTIVE"]
