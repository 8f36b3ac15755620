"""Distances, outlines and simplified tracks of positions on the globe, callable from SQL."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidepool.session import share_package

EARTH_RADIUS_KM = 6371.0088
CORNERS = pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))


def great_circle_km(lat_a: pd.Series, lon_a: pd.Series, lat_b: pd.Series, lon_b: pd.Series) -> pd.Series:
    """Distance between two points on a sphere (haversine); missing where a coordinate is."""
    a, b = np.radians(lat_a.astype(float)), np.radians(lat_b.astype(float))
    east = np.radians(lon_b.astype(float) - lon_a.astype(float))
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(east / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(half.clip(0, 1)))


# --- outlines ---------------------------------------------------------------------------------

def _turns_left(a: tuple[float, float], b: tuple[float, float], c: tuple[float, float]) -> bool:
    """Whether a, b, c turn left. Near a straight line, where rounding could decide, fractions do."""
    one, other = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(one - other) > 1e-15 * (abs(one) + abs(other)):
        return one > other
    (ax, ay), (bx, by), (cx, cy) = [(Fraction(x), Fraction(y)) for x, y in (a, b, c)]
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def convex_hull(lon: np.ndarray, lat: np.ndarray) -> list[tuple[float, float]]:
    """Corners of the smallest convex shape around flat points, counterclockwise from the leftmost, lowest one.

    Points on an edge are no corners. Points on one line give its two ends, equal points just one.
    """
    order = np.lexsort((lat, lon))
    lon, lat = lon[order], lat[order]
    # Of points above each other, only the lowest and the highest can be corners.
    new = np.diff(lon, prepend=np.nan) != 0
    lon, lat = (v[new | np.append(new[1:], True)] for v in (lon, lat))
    points = list(dict.fromkeys(zip(lon.tolist(), lat.tolist(), strict=True)))
    if len(points) < 3:
        return points

    def half(side: list[tuple[float, float]]) -> list[tuple[float, float]]:
        kept: list[tuple[float, float]] = []
        for point in side:
            while len(kept) > 1 and not _turns_left(kept[-2], kept[-1], point):
                kept.pop()
            kept.append(point)
        return kept[:-1]

    return half(points) + half(points[::-1])


def _covered_area(positions: pa.Array, area: pa.Array) -> pa.Scalar:
    corners = area.flatten()
    hull = convex_hull(*[corners.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)])
    found = {"positions": pa.compute.sum(positions).as_py() or 0, "area": [{"lon": x, "lat": y} for x, y in hull]}
    return pa.scalar(found, pa.struct([("positions", pa.int64()), ("area", CORNERS)]))


def register_covered_area(spark: SparkSession) -> None:
    """``covered_area(positions, area)``: the convex outline of many outlines, and how many positions they stand for.

    A single position is an outline of one corner. As the result can be aggregated again, a large group is
    best aggregated in parts first, and the parts then together. It is a struct of ``positions`` and ``area``.
    """
    share_package(spark)
    spark.udf.register("covered_area", F.arrow_udf(
        _covered_area, "positions bigint, area array<struct<lon: double, lat: double>>"))


# --- simplified tracks ------------------------------------------------------------------------

def positions_that_matter(micros: np.ndarray, lat: np.ndarray, lon: np.ndarray, max_km: float) -> np.ndarray:
    """Which positions of a track, given in time order, to keep so that no other is farther than ``max_km`` from
    where an even movement between its kept neighbours would have been at that time.

    The farthest position is kept (of equals, the first), and the parts before and after it are treated likewise.
    """
    kept = np.zeros(len(micros), bool)
    kept[[0, -1]] = True
    parts = [(0, len(micros) - 1)]
    while parts:
        first, last = parts.pop()
        if last - first < 2:
            continue
        inner = slice(first + 1, last)
        share = (micros[inner] - micros[first]) / max(micros[last] - micros[first], 1)
        away = great_circle_km(lat[inner], lon[inner], lat[first] + share * (lat[last] - lat[first]),
                               lon[first] + share * (lon[last] - lon[first]))
        farthest = int(away.argmax())
        if away[farthest] > max_km:
            middle = first + 1 + farthest
            kept[middle] = True
            parts += [(first, middle), (middle, last)]
    return kept


class TrackLine:
    """Table function that reduces one track, its rows in time order, to the positions that matter."""

    def __init__(self) -> None:
        self.batches: list[pa.RecordBatch] = []
        self.max_km = 0.0

    def eval(self, track: pa.RecordBatch, max_km: pa.Array) -> Iterator[pa.Table]:
        if len(track):
            self.batches.append(track.select(["ship_id", "ts", "lat", "lon"]))
            self.max_km = float(max_km[0].as_py())
        return iter(())

    def terminate(self) -> Iterator[pa.Table]:
        if self.batches:
            track = pa.Table.from_batches(self.batches)
            micros = track["ts"].cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_numpy()
            kept = positions_that_matter(micros, track["lat"].to_numpy(), track["lon"].to_numpy(), self.max_km)
            yield track.filter(pa.array(kept))


def register_track_line(spark: SparkSession) -> None:
    """``track_line(TABLE(...) PARTITION BY <track> ORDER BY <time>, max_km)``: each track's positions that matter.

    The table has the columns ``ship_id, ts, lat, lon``; others are left out. A task holds one track at a time, at
    32 bytes a position.
    """
    share_package(spark)
    spark.udtf.register("track_line", F.arrow_udtf(
        TrackLine, returnType="ship_id bigint, ts timestamp, lat double, lon double"))
