"""Hand-checked cases: distances, pairing rules and line validity."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import equator_line, messages, points
from trackhop.functions import haversine_m
from trackhop.operators.parse import parse_messages, split_valid
from trackhop.operators.segments import segments_table

DISTANCES = [
    ((0, 0), (0, 1), 111194.927),
    ((0, 179.5), (0, -179.5), 111194.927),
    ((0, 0), (0, 180), 20015086.796),
    ((-33.9, 151.2), (51.5, -0.1), 16994717.999),
    ((39.984702, 116.318417), (39.984712, 116.318447), 2.787),
]


@pytest.mark.parametrize("a,b,metres", DISTANCES)
def test_haversine(spark, a, b, metres):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]))], "la1 double, lo1 double, la2 double, lo2 double")
    d = df.select(haversine_m(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2")).alias("d")).first()["d"]
    assert round(d, 3) == metres
    back = df.select(haversine_m(F.col("la2"), F.col("lo2"), F.col("la1"), F.col("lo1")).alias("d")).first()["d"]
    assert math.isclose(d, back, rel_tol=1e-12)


def test_haversine_with_32_bit_coordinates(spark):
    df = spark.createDataFrame([(39.984702, 116.318417, 39.984712, 116.318447)], "la1 double, lo1 double, la2 double, lo2 double")
    f = [F.col(c).cast("float").cast("double") for c in ("la1", "lo1", "la2", "lo2")]
    assert round(df.select(haversine_m(*f).alias("d")).first()["d"], 3) == 2.127


# Cases: points on the equator in arrival order, one trajectory id. Expected
# totals after collapsing repeated keys (rows, metres, milliseconds) for the
# batch defaults, for the original store's rules (trajectory id alone,
# arrival order, key (traj_id, ts_ms)) and for the stream.
SEGMENT_CASES = [
    ("single", "a:0:0", (1, 0.0, 0), (1, 0.0, 0), (1, 0.0, 0)),
    ("in_order", "a:0:0 a:10:0.001 a:20:0.002", (3, 222.390, 20000), (3, 222.390, 20000), (3, 222.390, 20000)),
    ("late_point", "a:0:0 a:20:0.002 a:10:0.001 a:30:0.003", (4, 333.585, 30000), (4, 555.975, 40000), (4, 555.975, 40000)),
    ("repeated_second", "a:0:0 a:10:0.001 a:10:0.001 a:20:0.002", (4, 222.390, 20000), (3, 111.195, 10000), (4, 222.390, 20000)),
    ("shared_id", "a:0:0 b:1:1 a:10:0.001 b:11:1.001", (4, 222.390, 20000), (4, 333473.585, 11000), (4, 222.390, 20000)),
]


def _lines(spec):
    return [equator_line(u, "20260302000000", s, lon) for u, s, lon in points(spec)]


def _totals(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum("distance_m").alias("d"), F.sum("elapsed_ms").alias("e")).first()
    return (r["n"], round(r["d"] or 0.0, 3), int(r["e"] or 0))


# The sample feed line, and variants of it made up for these tests.
SAMPLE = "042,20260412081530,52.379189,4.899431,0,492,46124.3440972222,2026-04-12,08:15:30"
VALIDITY = [
    (SAMPLE, None, None),
    (SAMPLE.replace(",492,", ",-777,"), "invalid_altitude", "invalid_altitude"),
    (SAMPLE.replace("52.379189", "52.377719"), None, "invalid_altitude"),
    (SAMPLE.replace("52.379189", "-52.379189").replace("4.899431", "-4.899431").replace(",492,", ",-12,"), None, None),
    (SAMPLE + ",extra", None, None),
    (SAMPLE.split(",", 1)[0] + "," + SAMPLE.split(",", 2)[2], "malformed", "malformed"),
    (SAMPLE.replace("52.379189", "x"), "malformed", "malformed"),
    (SAMPLE.replace("52.379189", "NaN"), "malformed", "malformed"),
    (SAMPLE.replace("52.379189", "39.9d"), "malformed", "malformed"),
    (SAMPLE.replace("52.379189", "39.9f"), "malformed", "malformed"),
    (SAMPLE.replace("2026-04-12", "2026-02-30"), "malformed", "malformed"),
    (SAMPLE.replace("2026-04-12", "1969-12-31"), "malformed", "malformed"),
    ("   ", "malformed", "malformed"),
    (None, "malformed", "malformed"),
    (" " + SAMPLE + "\r", None, None),
]


@pytest.mark.parametrize("line,by_altitude,by_substring", VALIDITY)
def test_validity(spark, line, by_altitude, by_substring):
    parsed = parse_messages(messages(spark, [line]))
    for rule, want in (("altitude", by_altitude), ("substring", by_substring)):
        valid, rejected = split_valid(parsed, rule)
        got = rejected.select("reason").first()
        assert (got["reason"] if got else None) == want, rule
        assert valid.count() + rejected.count() == 1


def test_sample_time_and_key(spark):
    from trackhop.operators.readings import readings_table

    r = readings_table(parse_messages(messages(spark, [SAMPLE])).filter(F.col("reason").isNull())).first()
    assert r["ts_ms"] == 1775981730000
    assert r["row_key"] == "042|9223370260873045807"


def test_segments_with_32_bit_coordinates(spark):
    # Two made-up fixes 2.787 m apart near 116 degrees east.
    lines = [
        "042,20260412081530,39.984702,116.318417,0,492,0,2026-04-12,08:15:34",
        "042,20260412081530,39.984712,116.318447,0,492,0,2026-04-12,08:15:35",
    ]
    valid = parse_messages(messages(spark, lines)).filter(F.col("reason").isNull())
    assert _totals(segments_table(valid))[1] == 2.787
    assert _totals(segments_table(valid, coord_type="float"))[1] == 2.127
