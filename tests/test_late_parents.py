"""Rentals that wait for their parents, compared with validating everything at every load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeline.operators import validate as v
from spokeline.sources.raw import RawTables
from spokeline.streaming.retry import rentals_late_parent_retry, wait_for_parents

UTC = dt.timezone.utc
FEEDS = ["stations", "bikes", "users", "rentals"]


def plain_report(raw):
    """Looks up every rental in the validated tables of every load."""
    loads = sorted({r[0] for f in FEEDS for r in raw.raw(f).select("_load_timestamp").distinct().collect()})
    came, lacked, found = {}, {}, {}
    for t in loads:
        t = t.astimezone(UTC)
        tables = v.validate_all(*[raw.raw(f, until=t) for f in FEEDS], as_of=t)
        keys = lambda df, key: {r[0] for r in v.valid_only(df).select(key).collect()}
        users, bikes, stations = keys(tables.users, "user_id"), keys(tables.bikes, "bike_id"), keys(tables.stations, "station_id")
        kept = {r.rental_id for r in tables.rentals.select("rental_id").collect()}
        for r in v.dedup_rentals(raw.rentals(until=t)).filter("rental_id IS NOT NULL").collect():
            if r.rental_id not in came:
                came[r.rental_id] = t
                if r.rental_id not in kept:
                    lacked[r.rental_id] = [n for n, k, own in (("USER", r.user_id, users), ("BIKE", r.bike_id, bikes), ("START_STATION", r.start_station_id, stations)) if k not in own]
            elif r.rental_id in lacked and r.rental_id in kept:
                found.setdefault(r.rental_id, t)
    return {i: (came[i], missing, found.get(i)) for i, missing in lacked.items()}


def report(df):
    utc = lambda t: t and t.astimezone(UTC)
    rows = df.collect()
    assert len(rows) == len({r.rental_id for r in rows})
    return {r.rental_id: (utc(r.first_load), r.missing_parents, utc(r.recovered_at)) for r in rows}


@pytest.mark.parametrize("tables", ["odd"])
def test_every_load_looks_at_waiting_rentals_again(spark, data_root, tmp_path, tables):
    tables_dir = f"{data_root}/{tables}"
    found = report(rentals_late_parent_retry(spark, tables_dir, str(tmp_path)))
    assert found == plain_report(RawTables(spark, tables_dir))
    assert any(t for _, _, t in found.values()) and not all(t for _, _, t in found.values())
    again = wait_for_parents(spark, tables_dir, str(tmp_path))
    assert len(again.chain()) == again.last_version() and report(again.report()) == found
    # All loads are taken in one pass, and a waiting rental has no row for loads that change nothing.
    assert len(again.store.versions("decided")) == 1
    assert spark.read.parquet(f"{tmp_path}/decided/*").count() < 2 * spark.read.parquet(f"{tables_dir}/raw_rentals.parquet").count()
    # What recovered is in the fact, as is all that never waited; what waits isn't.
    ids = {r[0] for r in again.fact().select("rental_id").collect()}
    every = {r[0] for r in spark.read.parquet(f"{tables_dir}/raw_rentals.parquet").filter("rental_id IS NOT NULL").select("rental_id").collect()}
    assert ids == every - {i for i, (_, _, t) in found.items() if t is None}


def test_parents_and_corrections_recover_rentals(spark, tmp_path):
    def rows(feed, own, load, columns):
        day = dt.datetime(2026, load, 1, tzinfo=UTC)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas[feed])
        full = [{**dict.fromkeys(f.name for f in schemas[feed]), **dict(zip(columns, r)), "_metadata_filename": f"{feed}/{load}.csv",
                 "_metadata_file_row_number": i, "_load_timestamp": day} for i, r in enumerate(own, 1)]
        spark.createDataFrame([tuple(r.values()) for r in full], schema).write.mode("append").parquet(f"{tmp_path}/t/raw_{feed}.parquet")

    from spokeline.schemas import raw_schema
    schemas = {f: raw_schema(f) for f in FEEDS}
    person = lambda i: (i, "A Name", "1990-01-01", "a@b.example", "+441234567890", "verified")
    user, bike = ["user_id", "customer_name", "dob", "email", "phone", "kyc_status"], ["bike_id", "bike_type", "odometer_km"]
    station = ["station_id", "station_name", "latitude", "longitude", "capacity"]
    rental = ["rental_id", "user_id", "bike_id", "start_station_id", "duration_sec"]
    # Made-up feeds: r1 is whole, r2 lacks its bike and rider, r3 names a wrong bike, r4 waits for ever.
    rows("users", [person("u1")], 1, user)
    rows("bikes", [("b1", "classic", "5")], 1, bike)
    rows("stations", [("s1", "Hill", "1", "2", "5")], 1, station)
    rows("rentals", [("r1", "u1", "b1", "s1", "700"), ("r2", "u2", "b2", "s1", "700"), ("r3", "u1", "b9", "s1", "700"), ("r4", "u1", "b1", None, "700")], 1, rental)
    jobs = [report(rentals_late_parent_retry(spark, f"{tmp_path}/t", f"{tmp_path}/w"))]
    rows("bikes", [("b2", "classic", "5")], 2, bike)
    rows("rentals", [("r3", "u1", "b1", "s1", "700"), ("r1", "u1", "b7", "s1", "700")], 2, rental)
    jobs.append(report(rentals_late_parent_retry(spark, f"{tmp_path}/t", f"{tmp_path}/w")))
    rows("users", [person("u2")], 3, user)
    jobs.append(report(rentals_late_parent_retry(spark, f"{tmp_path}/t", f"{tmp_path}/w")))
    first, second, third = [dt.datetime(2026, m, 1, tzinfo=UTC) for m in (1, 2, 3)]
    want = {"r2": (first, ["USER", "BIKE"], None), "r3": (first, ["BIKE"], None), "r4": (first, ["START_STATION"], None)}
    assert jobs[0] == want
    want["r3"] = (first, ["BIKE"], second)
    assert jobs[1] == want
    want["r2"] = (first, ["USER", "BIKE"], third)
    assert jobs[2] == want
    fact = {r.rental_id: r.bike_id for r in wait_for_parents(spark, f"{tmp_path}/t", f"{tmp_path}/w").fact().collect()}
    assert fact == {"r1": "b1", "r2": "b2", "r3": "b1"}
