"""Forecast departures: against a plain version, blind to the future, better than a repeat."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from spokeline.plans import demand

FIRST = dt.date(2026, 3, 2)  # a Monday
FLOW, STATIONS = "station_id string, day date, departures bigint", "station_id string, dq_status string"


def day(n):
    return FIRST + dt.timedelta(n)


def plain_forecast(flow, first):
    left, days = Counter(), Counter()
    for station in {s for s, d, n in flow if s and d < first and n}:
        past = {d: n for s, d, n in flow if s == station and d < first}
        d = min(min(d for d in past if past[d]), first - dt.timedelta(28))
        while d < first:
            weight = round(10_000 * 0.5 ** (((first - d).days - 1) / 90))
            days[station, d.weekday()] += weight
            left[station, d.weekday()] += weight * past.get(d, 0)
            d += dt.timedelta(1)
    share = lambda keys: sum(left[k] for k in keys) / sum(days[k] for k in keys)
    out = {}
    for s, w in days:
        expected = share([k for k in days if k[0] == s]) * share([k for k in days if k[1] == w]) / share(list(days))
        out[s, w] = expected * (left[s, w] + 500_000) / (expected * days[s, w] + 500_000)
    return out


@pytest.fixture(scope="module")
def flow():
    office = [("office", day(-n), 9) for n in range(1, 200) if day(-n).weekday() < 5]
    return [*office, *[("park", day(-n), n % 4) for n in range(1, 100)], ("new", day(-1), 6), ("old", day(5), 3), ("park", day(3), 500),
            ("closed", day(-3), 2), (None, day(-2), 4)]


def test_forecast_of_a_few_stations(spark, flow):
    stations = spark.createDataFrame([(s, "VALID") for s in ("office", "park", "new", "old", "never")] + [("closed", "INVALID")], STATIONS)
    found = {(r.station_id, r.day): r.forecast_departures for r in
             demand.forecast_departures(spark.createDataFrame(flow, FLOW), stations, FIRST, 14).collect()}
    want = plain_forecast(flow, FIRST)
    assert len(found) == 5 * 14
    for (station, d), expected in found.items():
        assert expected == pytest.approx(want.get((station, d.weekday()), 0.0))
    assert found["never", FIRST] == found["old", day(5)] == 0
    assert found["office", day(1)] > 6 > 1 > found["office", day(5)]


def test_nothing_known_gives_zeros(spark):
    stations = spark.createDataFrame([("a", "VALID")], STATIONS)
    found = demand.forecast_departures(spark.createDataFrame([], FLOW), stations, FIRST, 3).collect()
    assert sorted(map(tuple, found)) == [("a", day(n), 0.0) for n in range(3)]


def test_later_departures_change_nothing(spark, flow):
    stations = spark.createDataFrame([("office", "VALID"), ("park", "VALID")], STATIONS)
    of = lambda rows: sorted(map(tuple, demand.forecast_departures(spark.createDataFrame(rows, FLOW), stations, FIRST).collect()))
    assert of(flow) == of([r for r in flow if r[1] < FIRST])


def test_error_against_a_repeat(spark):
    forecast = spark.createDataFrame([("a", day(0), 2.0), ("a", day(1), 1.0)], "station_id string, day date, forecast_departures double")
    flow = spark.createDataFrame([("a", day(0), 4), ("a", day(-34), 3), ("b", day(1), 9)], FLOW)
    assert tuple(demand.forecast_error(forecast, flow).first()) == (4, 4.0 + 1.0, 16.0 + 9.0)


def test_forecast_beats_the_repeat(spark, data_root):
    root = tempfile.mkdtemp(prefix="spokeline-demand-")
    found = demand.station_demand_forecast(spark, f"{data_root}/sf0.01", work_root=root)
    assert found.groupBy("station_id", "day").count().where("count > 1").isEmpty()
    errors = demand.TableStore(spark, root).read_appended("forecast_errors").collect()
    assert len(errors) == 2
    for e in errors:
        assert e.departures >= 100 and e.squared_error <= 0.7 * e.repeat_squared_error
