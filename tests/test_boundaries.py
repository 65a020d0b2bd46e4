"""Hand-written raw rows at every threshold of validation and the KPIs.

All records below are made up for the tests.
"""

import datetime as dt

from spokeline.operators import validate as v
from spokeline.plans.curated import upsert_rentals
from spokeline.schemas import raw_schema

LOAD = dt.datetime(2026, 12, 1, 2, 0, tzinfo=dt.timezone.utc)
AS_OF = "2027-01-10 00:00:00"


def raw(spark, feed, rows, load=LOAD, file="f.csv"):
    full = [tuple(r) + (file, i + 1, load) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, raw_schema(feed))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def bike(bid, kind, battery, odometer="100", service="2026-12-01", status="available", firmware="1.0"):
    return (bid, kind, status, "2020-01-01", service, odometer, battery, firmware)


def test_bike_thresholds(spark):
    rows = [bike("e-1", "ebike", "-1"), bike("e0", "ebike", "0"), bike("e14", "ebike", "14"),
            bike("e15", "ebike", "15"), bike("e100", "ebike", "100"), bike("e101", "ebike", "101"),
            bike("eN", "ebike", None), bike("c-1", "classic", "-1"), bike("cN", "classic", None),
            bike("o8000", "classic", None, odometer="8000"), bike("o50000", "classic", None, odometer="50000"),
            bike("o50001", "classic", None, odometer="50001"), bike("oNeg", "classic", None, odometer="-1"),
            bike("s180", "classic", None, service="2026-07-14"), bike("s181", "classic", None, service="2026-07-13"),
            bike("sNone", "classic", None, service=None), bike("sBefore", "classic", None, service="2019-12-31"),
            bike("fw", "classic", None, firmware="  "), bike("cargo", "cargo", "50")]
    out = by_key(v.validate_bikes(raw(spark, "bikes", rows), AS_OF), "bike_id")
    assert [out[k].low_battery_flag for k in ["e0", "e14", "e15", "e100"]] == [1, 1, 0, 0]
    assert out["e-1"].dq_reason == "INVALID_BATTERY" and out["e101"].dq_reason == "INVALID_BATTERY"
    assert out["eN"].dq_reason == "INVALID_BATTERY" and out["cN"].dq_status == "VALID"
    assert out["c-1"].battery_level is None and out["c-1"].dq_status == "VALID"
    assert [out[k].high_usage_flag for k in ["o8000", "o50000", "o50001"]] == [0, 0, 1]
    assert out["oNeg"].dq_reason == "INVALID_ODOMETER"
    # 2026-07-14 is 180 days before 2027-01-10; 2026-07-13 is 181.
    assert [out[k].service_overdue_flag for k in ["s180", "s181", "sNone"]] == [0, 1, 0]
    assert out["sBefore"].dq_reason == "INVALID_SERVICE_DATE"
    assert out["fw"].firmware_issue_flag == 1 and out["cargo"].dq_reason == "INVALID_TYPE"


def user(uid, dob="1990-05-05", email="a@b.test", phone="+123456789012", kyc="verified", name="Ann"):
    return (uid, name, dob, "f", email, phone, "1, Street", "Town", "State", "North", kyc,
            "2020-01-01", "0", None)


def test_user_thresholds(spark):
    rows = [user("age10", dob="2017-12-31"), user("age11", dob="2016-01-01"),
            user("noDob", dob="31/12/1990"), user("dotless", email="a@btest"),
            user("dash", phone="12-34"), user("failed", kyc="failed"), user("review", kyc="in_review"),
            user("many", dob=None, email=None, phone=None), user("blank", name="  ")]
    out = by_key(v.validate_users(raw(spark, "users", rows), AS_OF), "user_id")
    assert out["age10"].age == 10 and out["age10"].dq_reason == "INVALID_AGE"
    assert out["age11"].age == 11 and out["age11"].dq_status == "VALID"
    assert out["noDob"].dq_reason == "MISSING_DOB" and out["dotless"].dq_reason == "INVALID_EMAIL"
    assert out["dash"].dq_reason == "INVALID_PHONE"
    assert out["failed"].kyc_status == "REJECTED" and out["failed"].dq_status == "VALID"
    assert out["review"].dq_reason == "INVALID_KYC"
    assert out["many"].dq_reason == "MISSING_DOB"
    assert out["blank"].customer_name == "" and out["blank"].dq_status == "VALID"


def rental(rid, duration="600", distance="1.0", start="2026-11-01 10:00:00", end="2026-11-01 10:10:00",
           user_id="u", bike_id="b", station="s", end_station="s", price="2.0", channel="app"):
    return (rid, user_id, bike_id, station, end_station, start, end, duration, distance, price, "plan",
            channel, "dev", "45,12", "45,12", "False")


def parents(spark):
    users = v.validate_users(raw(spark, "users", [user("u"), user("bad", kyc=None)]), AS_OF)
    bikes = v.validate_bikes(raw(spark, "bikes", [bike("b", "classic", None), bike("xb", "cargo", None)]), AS_OF)
    stations = v.validate_stations(raw(spark, "stations", [
        ("s", "S", "45", "12", "10", "n", "a", "2020-01-01", "active"),
        ("xs", None, "45", "12", "10", "n", "a", "2020-01-01", "active")]), AS_OF)
    return users, bikes, stations


def test_rental_thresholds(spark):
    rows = [rental("d-1", "-1"), rental("d0", "0"), rental("d59", "59"), rental("d60", "60"),
            rental("dN", None), rental("v60", "60", "1.0"), rental("v80", "3600", "80"),
            rental("v80+", "3600", "80.5"), rental("endFirst", end="2026-11-01 09:00:00"),
            rental("negDist", distance="-0.1"), rental("noUser", user_id="zz"), rental("badUser", user_id="bad"),
            rental("badBike", bike_id="xb"), rental("badStation", station="xs"),
            rental("unknownEnd", end_station="nowhere"), rental("nulls", price=None, channel=None)]
    users, bikes, stations = parents(spark)
    out = by_key(v.validate_rentals(raw(spark, "rentals", rows), users, bikes, stations, AS_OF), "rental_id")
    assert set(out) == {r[0] for r in rows} - {"noUser", "badUser", "badBike", "badStation"}
    assert [out[k].ultra_short_trip_flag for k in ["d-1", "d0", "d59", "d60", "dN"]] == [1, 1, 1, 0, 0]
    assert out["d0"].speed_kmh is None and out["d-1"].dq_status == "INVALID"
    assert out["v60"].speed_kmh == 60.0 and out["v60"].unrealistic_speed_flag == 0
    assert out["v80"].unrealistic_speed_flag == 1
    assert out["endFirst"].dq_status == "INVALID" and out["negDist"].dq_status == "INVALID"
    assert out["unknownEnd"].dq_status == "VALID" and out["nulls"].price is None
    fact = by_key(upsert_rentals(None, v.validate_rentals(raw(spark, "rentals", rows), users, bikes,
                                                            stations, AS_OF), AS_OF), "rental_id")
    # Speed exactly 80 is not above 80; ultra-short trips are flagged; NULLs never flag.
    assert (fact["v80"].is_flagged, fact["v80+"].is_flagged, fact["d59"].is_flagged, fact["dN"].is_flagged) == (
        False, True, True, False)


def test_dedup_ties_nulls_and_invalid_newest(spark):
    first = raw(spark, "stations", [("s1", "Old", "45", "12", "10", "n", "a", "2020-01-01", "active"),
                                    ("s2", "A", "45", "12", "10", "n", "a", None, "active")], file="a.csv")
    later = raw(spark, "stations", [("s1", "New", "45", "12", "-5", "n", "a", "2020-01-01", "active"),
                                    ("s2", "B", "45", "12", "10", "n", "a", "2019-01-01", "active"),
                                    (None, "X", "45", "12", "10", "n", "a", "2020-01-01", "active"),
                                    (None, "Y", "45", "12", "10", "n", "a", "2021-01-01", "active")],
                load=LOAD + dt.timedelta(days=31), file="b.csv")
    out = by_key(v.validate_stations(first.unionByName(later), AS_OF), "station_id")
    # Tied install dates: the later load wins even though its record is invalid.
    assert out["s1"].station_name == "New" and out["s1"].dq_reason == "INVALID_CAPACITY"
    # A dated record beats a NULL date; NULL keys collapse into one row.
    assert out["s2"].station_name == "B"
    assert out[None].station_name == "Y" and out[None].dq_reason == "MISSING_ID"
