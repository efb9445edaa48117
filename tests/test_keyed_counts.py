"""Key scans on a small table of harbour berths, with counts worked out by hand."""

from __future__ import annotations

import pytest

from trackhop.operators import analytics as A
from trackhop.sinks.keyed import write_keyed

# Made up for the test: berth, tide in centimetres, ship (null if free).
BERTHS = [
    ("ant/01", 120, "Alma"), ("ant/02", -35, None), ("ant/03", 0, "Brio"),
    ("gen/01", 15, "Cora"), ("gen/10", 15, None), ("gen/2", 40, "Dune"),
    ("osl", -80, "Echo"), ("osl/01", -80, "Faro"), ("rot/07", 210, None),
]


@pytest.fixture(scope="module")
def berths(spark):
    return spark.createDataFrame(BERTHS, "berth string, tide int, ship string")


def test_table_split_into_key_ranges_holds_every_row(spark, berths, tmp_dir):
    back = spark.read.parquet(write_keyed(berths, f"{tmp_dir}/berths", "berth", 3))
    assert sorted(r["berth"] for r in back.collect()) == [b for b, _, _ in BERTHS]
