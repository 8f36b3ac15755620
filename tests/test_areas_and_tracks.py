"""Monthly areas and simplified tracks against plain versions of the same rules."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tidepool.functions.geography import EARTH_RADIUS_KM, convex_hull


def hull(points):
    return convex_hull(np.array([p[0] for p in points], float), np.array([p[1] for p in points], float))


def side(a, b, p):
    (ax, ay), (bx, by), (px, py) = [tuple(map(Fraction, q)) for q in (a, b, p)]
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def check_outline(corners, points):
    """Corners are given points, turn left without straight angles, and leave no point outside."""
    assert set(corners) <= set(points) and len(set(corners)) == len(corners)
    assert corners[0] == min(points)
    if len(corners) == 1:
        assert set(points) == set(corners)
    elif len(corners) == 2:
        assert corners[1] == max(points) and all(side(*corners, p) == 0 for p in points)
    else:
        for a, b, c in zip(corners, corners[1:] + corners[:1], corners[2:] + corners[:2], strict=True):
            assert side(a, b, c) > 0
            assert all(side(a, b, p) >= 0 for p in points)


def test_hull_of_special_shapes():
    assert hull([(1, 1)] * 3) == [(1, 1)]
    assert hull([(2, 2), (0, 0), (1, 1)]) == [(0, 0), (2, 2)]
    assert hull([(5, 3), (5, 1), (5, 2)]) == [(5, 1), (5, 3)]
    assert hull([(0, 1), (0, 0), (1, 0), (1, 1), (0.5, 0), (0.5, 0.5), (0, 0.5)]) == [(0, 0), (1, 0), (1, 1), (0, 1)]


@pytest.mark.parametrize("seed", range(20))
def test_hull_of_random_points(seed):
    draw = random.Random(seed)
    step = draw.choice([0.1, 1 / 3, 1])  # multiples of 0.1 lie almost, but not always exactly, on lines
    points = [(draw.randrange(8) * step, draw.randrange(8) * step) for _ in range(draw.randrange(1, 40))]
    check_outline(hull(points), points)


def tracks(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/vessel_positions.parquet").where(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").selectExpr(
        "ship_id", "year(ts) * 100 + month(ts) AS month", "unix_micros(ts) AS t", "lat", "lon").distinct().collect()
    found = defaultdict(list)
    for r in rows:
        found[r.ship_id, r.month].append((r.t, r.lat, r.lon))
    return {k: sorted(v) for k, v in found.items()}


def km(lat_a, lon_a, lat_b, lon_b):
    a, b, east = math.radians(lat_a), math.radians(lat_b), math.radians(lon_b - lon_a)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(
        math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(east / 2) ** 2)))


def reduced(track, max_km):
    """Positions that matter, by the definition, part by part."""
    (t0, lat0, lon0), (t1, lat1, lon1) = track[0], track[-1]
    away = []
    for t, lat, lon in track[1:-1]:
        share = (t - t0) / (t1 - t0) if t1 > t0 else 0
        away.append(km(lat, lon, lat0 + share * (lat1 - lat0), lon0 + share * (lon1 - lon0)))
    if not away or max(away) <= max_km:
        return [track[0], track[-1]][:len(track)]
    middle = away.index(max(away)) + 1
    return reduced(track[:middle + 1], max_km)[:-1] + reduced(track[middle:], max_km)
