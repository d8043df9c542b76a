"""Rent shifts, feature combinations and the mart by month, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from casaflow import schemas
from casaflow.operators import staging
from casaflow.operators.combinations import combinations
from casaflow.operators.shifts import rent_shifts, stretch_starts
from casaflow.sources import months


def every_split(y: list[float], strength: float) -> tuple[int, ...]:
    n = len(y)
    penalty = strength * math.log(n) * np.mean(np.diff(y) ** 2) if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [y[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum(np.var(p) * len(p) for p in parts) + penalty * len(parts)
            found.append((round(cost, 10), k, (0, *cuts)))
    return min(found)[2]


@pytest.mark.parametrize("strength", [0.2, 1.0, 3.0])
def test_cheapest_of_all_splits(strength):
    rng = random.Random(3)
    for n in [1, 2, 3, 6, 9, 10]:
        for _ in range(6):
            y = [7 + (i > n // 2) * 0.5 + rng.choice([0, 0.05, 0.1]) for i in range(n)]
            assert stretch_starts(np.array(y), strength) == every_split(y, strength)
    assert stretch_starts(np.full(24, 6.9), strength) == (0,)


def test_rent_shift_is_found(spark):
    rows = []
    for i in range(24):
        price = 1000 if i < 12 else 1500
        rows += [("x", p, 2023 + i // 12, i % 12 + 1, "A") for p in (price - 10, price, price + 10 + i)]
        rows += [("y", 800, 2023 + i // 12, i % 12 + 1, "B"), ("z", 0, 2023, 1, "C"), ("z", None, 2023, 1, "C")]
    mart = spark.createDataFrame(
        rows, "id string, price int, listing_year long, listing_month long, geojson_name string"
    )
    found = rent_shifts(mart).orderBy("geojson_name", "stretch").collect()
    assert [tuple(r[:5]) for r in found] == [("A", 1, 2023, 1, 12), ("A", 2, 2024, 1, 12), ("B", 1, 2023, 1, 24)]
    assert [round(r["rent_level"], 6) for r in found] == [1000, 1500, 800]
    assert found[0]["change_pct"] is None and round(found[1]["change_pct"], 6) == 50


def test_combinations_equal_counting_all_sets(spark):
    rng = random.Random(5)
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows, latest = [], {}
    for i in range(200):
        phrases = [p for p in "ábCd e" if rng.random() < 0.4]
        rows.append((f"x{i}", ["old", "older"], early))
        rows += [(f"x{i}", phrases[:2] + [None], late), (f"x{i}", phrases[::-1], late)] * 2
        latest[f"x{i}"] = set(phrases)
    rows += [("none", None, late), ("none", ["b", "C"], early)]
    listings = [s for s in latest.values() if s]
    counts = Counter(
        c for s in listings for k in range(1, 7) for c in itertools.combinations(sorted(s), k)
    )
    n = len(listings)
    expected = {
        c: (m, m / n / math.prod(counts[(p,)] / n for p in c))
        for c, m in counts.items()
        if len(c) > 1 and m * 10 >= n
    }
    raw = spark.createDataFrame(rows, "id string, detail array<string>, scraped_at timestamp_ntz")
    found = combinations(raw, one_in=10).collect()
    assert len(found) == len(expected) > 5
    for row in found:
        assert (row["n_ids"], pytest.approx(row["lift"])) == expected[tuple(row["phrases"])]
    assert combinations(raw.where("id = 'nobody'")).count() == 0


def test_only_changed_months_are_rewritten(spark, scratch):
    def row(i, area, month):
        return (f"x{i}", f"{900 + i} €", "t", ["T2", "70 m²"], [], area, dt.datetime(2024, month, 3))

    first = [row(i, "a", month) for month in (1, 2, 3) for i in range(5)]
    # A repeated row, a new month, and a row in an unknown area.
    arriving = [row(1, "a", 2), row(9, "b", 4), row(7, "nowhere", 3)]
    areas = spark.createDataFrame([("a", "A"), ("b", "B")], "slug string, geoJSON string")
    path = os.path.join(scratch, "mart")

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}

    def refresh(rows):
        raw = spark.createDataFrame(rows, schemas.RAW_LISTINGS)
        found = sorted(map(tuple, months.refresh_mart(raw, areas, path).collect()))
        mart = staging.build_mart(staging.clean_listings(raw), areas)
        assert sorted(map(str, months.read_mart(spark, path).collect())) == sorted(map(str, mart.collect()))
        return found

    assert refresh(first) == [(2024, m, 5, 5, True) for m in (1, 2, 3)]
    before = files()
    assert refresh(first + arriving) == [
        (2024, 1, 5, 0, False),
        (2024, 2, 6, 1, True),
        (2024, 3, 5, 0, False),
        (2024, 4, 1, 1, True),
    ]
    after = files()
    kept = {f for f in before if "listing_month=2" not in f}
    assert kept <= after and not (before - kept) & after
    assert not any(r[-1] for r in refresh(first + arriving)) and files() == after
