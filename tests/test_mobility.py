"""Areas and travel modes against DuckDB, brute force and rows worked out by hand."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.conftest import compare_with_sql, data_dir
from tests.helpers import equator_line, messages
from trackhop.operators.breaks import class_starts
from trackhop.plans import mobility as MO
from trackhop.plans import mobility_sql as MQ


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_areas_match_sql(spark, folder):
    compare_with_sql(MO.popular_areas(spark, data_dir(folder)), data_dir(folder), MQ.POPULAR_AREAS_SQL)


def test_areas_by_hand(spark, tmp_dir):
    # Cells 35999, 0 and 1 touch across the meridian; 5 stands alone; only one user visits 9.
    lons = {"a": [-0.005, 0.005, 0.015, 0.055, 0.095], "b": [-0.005, 0.005, 0.015, 0.055]}
    lines = [equator_line(u, f"t{u}", i, lon) for u, found in lons.items() for i, lon in enumerate(found)]
    messages(spark, lines).write.parquet(f"{tmp_dir}/feed_messages.parquet")
    rows = {tuple(r) for r in MO.popular_areas(spark, tmp_dir).collect()}
    assert rows == {(0, 0, 3, 2, 2, 6), (0, 5, 1, 2, 2, 2)}
    assert MO.popular_areas(spark, tmp_dir, min_users=3).count() == 0


def spread(values, starts):
    classes = np.searchsorted(starts, values, "right")
    return sum(((own := values[classes == c]) - own.mean()).__pow__(2).sum() for c in np.unique(classes))


@pytest.mark.parametrize("scale", [1.0, 1e-4])
def test_classes_are_near_the_best(spark, scale):
    rng = np.random.default_rng(5)
    # Three close groups and one value far from them.
    values = np.sort(np.concatenate([rng.normal(m, 0.2, 12) * scale for m in (0, 1, 3)] + [[50.0]]))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    best = min(spread(values, [values[0], *values[list(c)]]) for c in combinations(range(1, len(values)), 3))
    starts = class_starts(df, 4)
    assert len(starts) == 4 and spread(values, starts) <= 1.05 * best + 1e-12


def test_few_values_have_classes_of_their_own(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0001,), (90.0,), (None,)], "v double")
    assert class_starts(df, 4) == [1.0, 1.0001, 90.0]
    assert class_starts(df.where("v is null"), 4) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_modes_rise_with_speed(spark, folder):
    rows = sorted((r.mean_speed_mps, r["mode"]) for r in MO.trajectory_travel_modes(spark, data_dir(folder)).collect())
    modes = [m for _, m in rows]
    assert modes == sorted(modes) and set(modes) == {1, 2, 3, 4}
