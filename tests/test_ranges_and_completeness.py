"""Rent ranges on held-out rents, and capture completeness against a plain count."""

from __future__ import annotations

import random
import statistics

from casaflow import schemas
from casaflow.operators.crawl import capture_completeness
from casaflow.operators.model import rent_ranges


def test_ranges_hold_most_held_out_rents(spark):
    rng = random.Random(2)

    def home(i):
        area, rooms = rng.choice("AB"), rng.randint(0, 4)
        sqm = 30 + 20 * rooms + rng.randint(0, 20)
        price = int((10 + 5 * (area == "A")) * sqm * rng.uniform(0.8, 1.25))
        price = price * 100 if i % 200 == 0 else price  # misread cents
        return (f"x{i}", price, rooms, sqm, rng.random() < 0.5, False, rng.random() < 0.3, 2024, 1, area)

    names = [f.name for f in schemas.MART.fields]
    mart = spark.createDataFrame([home(i) for i in range(3000)], schemas.MART)
    later = [home(i) for i in range(1, 200)] + [home(i) for i in range(201, 400)]
    odd = [("new", None, 2, 80, False, False, False, 2024, 2, "C"), ("none", 900, None, 80, False, False, False, 2024, 2, "A")]
    current = spark.createDataFrame(later + odd, schemas.MART)
    found = {r["listing_id"]: r for r in rent_ranges(current, mart).collect()}
    assert len(found) == len(later) + 2 and names == current.columns
    assert found["none"]["rent_low"] is None and found["none"]["rent_high"] is None
    assert 0 <= found["new"]["rent_low"] < found["new"]["rent_high"]
    inside = [found[r[0]]["rent_low"] <= r[1] <= found[r[0]]["rent_high"] for r in later]
    assert 0.7 <= sum(inside) / len(inside) <= 0.9
    widths = [found[r[0]]["rent_high"] - found[r[0]]["rent_low"] for r in later]
    tenths = statistics.quantiles([r["price"] for r in mart.collect()], n=10)
    assert statistics.median(widths) < tenths[-1] - tenths[0]
    nothing = rent_ranges(current, mart.where("price < 0"))
    assert nothing.where("rent_low IS NOT NULL OR rent_high IS NOT NULL").isEmpty()


def test_completeness_counts_chosen_pages(spark):
    def page(url, attempt, count, ids, good=True):
        items = None if ids is None else [(n, i, "9", "t", [], []) for n, i in enumerate(ids)]
        return (url, attempt, False, [count], good, good, ids is not None, len(ids or []), items)

    a, b, c = (f"https://x/y/z/{slug}/" for slug in "abc")
    scanned = [
        page(a, 1, "70", ["0"], good=False),
        page(a, 2, "70", ["1", "2", "3"]),
        page(a, 3, "900", ["8"]),
        page(a + "pagina-2", 1, "71", ["3", "4"]),
        page(a + "pagina-3", 4, "70", ["5"]),  # too late an attempt
        page(a + "pagina-4", 1, "70", ["6"]),  # beyond the last page
        page(a + "pagina-02", 1, "70", ["7"]),  # no page of the crawl
        page(b, 1, "0", None),
        page(c, 1, "x", ["1"]),
    ]
    seeds = spark.createDataFrame([("a", a), ("b", b), ("c", c)], "slug string, url string")
    found = capture_completeness(spark.createDataFrame(scanned, schemas.SCANNED_PAGE), seeds)
    assert sorted(map(tuple, found.collect())) == [("a", 70, 3, 2, 5, 4, 4 / 70), ("b", 0, 1, 1, 0, 0, None)]
