"""Stations suggested for doubtful trips, against a comparison with every station."""

import math
import random

import pytest
from spokeline.operators import validate as v
from spokeline.plans.correction import nearest_stations, trip_station_correction


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def nearest(point, stations):
    return min((math.floor(metres(point, at) + 0.5), i) for i, at in stations.items())


def test_nearest_station_anywhere_on_earth(spark):
    draw = random.Random(5)
    near = lambda lat, lon, spread: (lat + draw.uniform(-spread, spread), lon + draw.uniform(-spread, spread))
    stations = {f"S{i:03}": near(*draw.choice([(51.5, -0.1), (-17.0, 179.5), (89.4, 10.0)]), 0.3) for i in range(150)}
    stations |= {"twin b": (10.0, 10.0), "twin a": (10.0, 10.0), "pole": (-90.0, 0.0)}
    points = [near(51.5, -0.1, 0.4) for _ in range(60)] + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    points += [(0.0, 0.0), (0.0, 180.0), (90.0, 0.0), (-90.0, 77.0), (-17.0, -179.9), (10.0, 10.0), (10.0, 10.0)]
    found = nearest_stations(spark.createDataFrame(points, "lat double, lon double"),
                             spark.createDataFrame([(i, *at) for i, at in stations.items()], "station_id string, lat double, lon double")).collect()
    assert {(r.lat, r.lon): (r.distance_m, r.station_id) for r in found} == {p: nearest(p, stations) for p in points}
    assert len(found) == len(set(points))
    assert nearest_stations(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame([], "station_id string, lat double, lon double")).count() == 0
