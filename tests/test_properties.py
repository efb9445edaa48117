"""Properties of the distance formula over many generated point pairs, in one Spark job."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackhop.functions import EARTH_RADIUS_M, haversine_m

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)
pairs = st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_distance_is_a_bounded_symmetric_metric(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
        haversine_m(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
        haversine_m(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("aa"),
    ).collect()
    for r in out:
        assert 0 <= r["ab"] <= math.pi * EARTH_RADIUS_M + 1e-6
        assert math.isclose(r["ab"], r["ba"], rel_tol=1e-9, abs_tol=1e-6)
        assert r["aa"] == 0
