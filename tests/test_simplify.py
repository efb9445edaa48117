"""Thinned lines against a plain recursive version, in one piece and in many."""

from __future__ import annotations

import math
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import equator_line, messages
from trackhop.operators.simplify import simplified
from trackhop.plans import mobility as MO
from trackhop.plans import topic as T

COLUMNS = ["user_id", "traj_id", "ts_ms", "partition", "offset", "lat", "lon"]


def off_line(p, a, b):
    dy, dx = b[0] - a[0], b[1] - a[1]
    size = dy * dy + dx * dx
    t = min(1, max(0, ((p[0] - a[0]) * dy + (p[1] - a[1]) * dx) / size)) if size else 0
    return round(math.hypot(p[0] - a[0] - t * dy, p[1] - a[1] - t * dx), 3)


def plain(points, tolerance):
    """Indexes of the points that stay."""
    if len(points) < 3:
        return list(range(len(points)))
    far = [off_line(p, points[0], points[-1]) for p in points[1:-1]]
    if max(far) <= tolerance:
        return [0, len(points) - 1]
    middle = 1 + far.index(max(far))
    return plain(points[: middle + 1], tolerance)[:-1] + [middle + i for i in plain(points[middle:], tolerance)]


def expected(rows, tolerance):
    out = []
    for _, line in groupby(sorted(rows, key=lambda r: r[:5]), key=lambda r: r[:2]):
        line = list(line)
        lat0, lon0 = (math.radians(v) for v in line[0][5:])
        flat = [
            (6371000 * math.radians(r[5]), 6371000 * math.cos(lat0) * math.remainder(math.radians(r[6]) - lon0, 2 * math.pi)) for r in line
        ]
        out += [line[i] for i in plain(flat, tolerance)]
    return out


@pytest.mark.parametrize("folder,tolerance,piece", [("odd", 10.0, 100_000), ("odd", 50.0, 7), ("sf0.01", 10.0, 150)])
def test_equals_plain_version(spark, folder, tolerance, piece):
    readings = T.distinct_valid(spark, data_dir(folder)).select(COLUMNS)
    got = sorted(map(tuple, simplified(readings, tolerance, piece=piece).select(COLUMNS).collect()))
    want = sorted(expected([tuple(r) for r in readings.collect()], tolerance))
    assert got == want
    assert 0 < len(got) < readings.count()


def test_points_are_numbered_and_the_meridian_is_crossed(spark, tmp_dir):
    # Made-up track along the equator across longitude 180, then back: only the turn matters.
    lines = [equator_line("a", "t", s, lon) for s, lon in enumerate([179.98, 179.99, -180.0, -179.99, 179.985])]
    lines += [lines[2], equator_line("b", "t", 0, 1.0)]
    messages(spark, lines).write.parquet(f"{tmp_dir}/feed_messages.parquet")
    rows = MO.trajectory_simplified_lines(spark, tmp_dir).select("user_id", "point_no", "lon").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 179.98), ("a", 2, -179.99), ("a", 3, 179.985), ("b", 1, 1.0)]


def test_no_readings(spark):
    empty = spark.range(0).select(*(F.lit(0).cast(t).alias(c) for c, t in zip(COLUMNS, ["string", "string", "long", "int", "long", "double", "double"])))
    assert simplified(empty).count() == 0
