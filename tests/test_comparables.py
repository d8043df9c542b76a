"""Comparable listings against a plain comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from casaflow.operators import history
from casaflow.operators.comparables import comparables
from casaflow.plans import analytics, common

STATE = "id string, last_seen timestamp_ntz, price int, rooms int, sqm int, freguesia string"

FIELDS = [field.split()[0] for field in STATE.split(", ")]


def all_pairs(rows: list[tuple], k: int) -> set[tuple]:
    """Rows are (id, last_seen, price, rooms, sqm, area)."""
    found = set()
    for one in rows:
        if None in one[3:]:
            continue
        others = [o for o in rows if o[0] != one[0] and o[2] is not None and o[3] == one[3] and o[5] == one[5] and o[4] is not None]
        others.sort(key=lambda o: (abs(o[4] - one[4]), -o[1].timestamp(), o[0]))
        found |= {(one[0], n + 1, o[0], abs(o[4] - one[4]), o[2]) for n, o in enumerate(others[:k])}
    return found


def test_nearest_sizes_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [
        (
            f"x{i}",
            dt.datetime(2025, 1, rng.randint(1, 5)),
            rng.choice([None, None, 900, 1200]),
            rng.choice([1, 1, 2, None]),
            rng.choice([None, 40, 40, rng.randint(20, 200)]),
            rng.choice(["a", "a", "b", None]),
        )
        for i in range(600)
    ]
    found = comparables(spark.createDataFrame(rows, STATE), k=3).collect()
    assert set(map(tuple, found)) == all_pairs(rows, 3)
    assert comparables(spark.createDataFrame([], STATE)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_listings_equal_all_pairs(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    state = history.latest_state(common.raw(spark, data_dir)).select(*FIELDS)
    rows = [tuple(r) for r in state.collect()]
    latest = max(r[1] for r in rows)
    rows = [r for r in rows if (r[1].year, r[1].month) == (latest.year, latest.month)]
    found = analytics.comparable_listings(spark, data_dir).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == all_pairs(rows, 5)
