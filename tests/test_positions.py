"""Encounters, map tiles, positions by the minute and releases, against DuckDB and rows worked out by hand."""

from __future__ import annotations

import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql, data_dir
from tests.helpers import BASE, equator_line, messages
from trackhop.functions.pseudonyms import keyed_digest
from trackhop.plans import mobility as MO
from trackhop.plans import mobility_sql as MQ
from trackhop.plans import privacy as P
from trackhop.plans.privacy_sql import RELEASED_READINGS_SQL

START_MS = int((BASE - BASE.__class__(1970, 1, 1)).total_seconds() * 1000)
CASES = [
    (MO.user_encounters, MQ.USER_ENCOUNTERS_SQL),
    (MO.heat_map_tiles, MQ.HEAT_MAP_TILES_SQL),
    (MO.trajectory_minute_positions, MQ.TRAJECTORY_MINUTE_POSITIONS_SQL),
]


@pytest.fixture
def topic(spark, tmp_dir):
    """Writes made-up feed lines as the landed topic."""

    def write(lines):
        messages(spark, lines).write.mode("overwrite").parquet(f"{tmp_dir}/feed_messages.parquet")
        return tmp_dir

    return write


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_matches_sql(spark, folder, job, sql):
    compare_with_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_released_readings_match_sql(spark, folder):
    released = P.release_private_tracks(spark, data_dir(folder)).drop("person", "track")
    compare_with_sql(released, data_dir(folder), RELEASED_READINGS_SQL)


def test_encounters_across_meridian_and_midnight(spark, topic):
    # 0.0005 degrees on the equator are 56 m. c passes six minutes after b.
    lines = [
        equator_line("a", "t", -60, 179.9998), equator_line("b", "t", 60, -179.9997), equator_line("c", "t", 420, -179.9997),
        equator_line("a", "t", 5000, 10.0), equator_line("b", "t", 5000, 10.002),
    ]
    folder = topic(lines + lines)
    met = MO.user_encounters(spark, folder).collect()
    assert [tuple(r)[:5] for r in met] == [("a", "b", START_MS - 60_000, START_MS + 60_000, 2)]
    assert met[0].min_distance_m == pytest.approx(55.6, abs=0.1)
    wider = MO.user_encounters(spark, folder, 300.0, 8 * 60 * 1000)
    assert {(r.user_a, r.user_b) for r in wider.collect()} == {("a", "b"), ("a", "c"), ("b", "c")}
    assert MO.user_encounters(spark, folder, 0.0, 0).count() == 0


def test_encounters_in_a_crowd_match_sql(spark, topic):
    rng = random.Random(3)
    lines = [equator_line(rng.choice("abcde"), "t", rng.randrange(90_000), 180 - rng.random() / 20) for _ in range(1500)]
    folder = topic(lines)
    assert MO.user_encounters(spark, folder).count() == 10
    compare_with_sql(MO.user_encounters(spark, folder), folder, MQ.USER_ENCOUNTERS_SQL)


def test_encounters_at_the_limits(spark, topic):
    folder = topic([equator_line("a", "t", 0, 5.0), equator_line("b", "t", 300, 5.0), equator_line("c", "t", 601, 5.0)])
    assert [tuple(r)[:2] for r in MO.user_encounters(spark, folder).collect()] == [("a", "b")]
    assert [tuple(r)[:2] for r in MO.user_encounters(spark, folder, 0.0, 301_000).orderBy("user_a").collect()] == [("a", "b"), ("b", "c")]


def test_encounters_send_no_readings_through_the_driver(spark):
    plan = MO.user_encounters(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tiles_add_up(spark):
    tiles = MO.heat_map_tiles(spark, data_dir("odd"), deepest=5)
    per_zoom = {r.zoom: r.n for r in tiles.groupBy("zoom").agg(F.sum("n_readings").alias("n")).collect()}
    assert sorted(per_zoom) == list(range(6)) and len(set(per_zoom.values())) == 1


def test_minutes_across_the_meridian(spark, topic):
    # The last gap is longer than five minutes; its end is a full minute and was measured.
    folder = topic([equator_line("a", "t", 30, 179.0), equator_line("a", "t", 150, -179.0), equator_line("a", "t", 480, 0.0)])
    rows = MO.trajectory_minute_positions(spark, folder).orderBy("at_ms").collect()
    assert [((r.at_ms - START_MS) // 1000, round(r.lon, 6), r.measured) for r in rows] == [
        (60, 179.5, False), (120, -179.5, False), (480, 0.0, True),
    ]


def test_nothing_is_released_near_home(spark, topic):
    # 0.001 degrees are 111 m. The second trip passes where the first one began.
    trips = [("t1", [0.0, 0.001, 0.01, 0.02]), ("t2", [0.05, 0.04, 0.0015, 0.019, 0.03])]
    lines = [equator_line("a", t, i, lon) for t, lons in trips for i, lon in enumerate(lons)]
    lines += [equator_line("b", "t1", i, lon) for i, lon in enumerate([1.0, 0.0, 1.0])]
    folder = topic(lines)
    released = P.release_private_tracks(spark, folder, secret=b"made up", out=f"{folder}/release").collect()
    assert sorted(r.lon for r in released) == [0.0, 0.01, 0.04]
    assert len({r.person for r in released}) == 2 and len({r.track for r in released}) == 3
    assert sorted(released) == sorted(P.release_private_tracks(spark, folder, secret=b"made up").collect())
    assert not {r.person for r in released} & {r.person for r in P.release_private_tracks(spark, folder).collect()}
    assert spark.read.parquet(f"{folder}/release").columns == list(P.RELEASED)


@pytest.mark.parametrize("secret", [b"k", b"long" * 40])
def test_keyed_digest_is_hmac(spark, secret):
    found = spark.createDataFrame([("é7",)], "id string").select(keyed_digest(secret, F.col("id"))).first()[0]
    assert found == hmac.new(secret, "é7".encode(), hashlib.sha256).hexdigest()
