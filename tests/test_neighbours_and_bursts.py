"""Bordering areas, survival of listings and failure bursts against plain
Python, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from casaflow import schemas
from casaflow.functions.polygons import polygons_of, touch
from casaflow.operators import history, model, rents
from casaflow.operators.neighbours import neighbours
from casaflow.plans import analytics, common
from casaflow.streaming import jobs as sj

SHAPES = "feature_id bigint, properties struct<NOME:string,CODIGO:string>, geometry string"


def box(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def test_boxes_border_each_other_where_they_overlap(spark):
    rng = random.Random(1)
    boxes = []
    for _ in range(150):
        x, y, size = rng.randrange(60), rng.randrange(60), rng.choice([1, 2, 5, 40])
        boxes.append((x, y, x + rng.randint(1, size), y + rng.randint(1, size)))
    expected = {
        (i, j)
        for j, b in enumerate(boxes)
        for i, a in enumerate(boxes[:j])
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    }
    rows = [(i, (f"n{i}", None), polygon(box(*b)[::-1])) for i, b in enumerate(boxes)]
    rows += [(900, None, None), (901, ("x", None), "{"), (902, ("x", None), '{"type":"Point","coordinates":[1,1]}')]
    found = neighbours(spark.createDataFrame(rows, SHAPES)).collect()
    assert Counter((r["feature_id"], r["neighbour_id"]) for r in found) == Counter(expected)
    assert all(r["name"] == f"n{r['feature_id']}" for r in found)
    assert neighbours(spark.createDataFrame([], SHAPES)).count() == 0


@pytest.mark.parametrize(
    ("one", "other", "near"),
    [
        (polygon(box(0, 0, 9, 9), box(2, 2, 7, 7)), polygon(box(3, 3, 4, 4)), False),  # in the hole
        (polygon(box(0, 0, 9, 9), box(2, 2, 7, 7)), polygon(box(3, 3, 7, 4)), True),  # at its edge
        (polygon(box(0, 0, 9, 9)), polygon(box(3, 3, 4, 4)), True),
        (polygon(box(0, 0, 1, 1)), polygon(box(1, 1, 2, 2)), True),
        ('{"type":"Polygon","coordinates":[[[0,0],[0.1,0],[0,1]]]}', polygon(box(0.1, 0, 1, 1)), True),
        (
            '{"type":"Polygon","coordinates":[[[0,0],[0.10000000000000000000000000000000001,0],[0,1]]]}',
            '{"type":"Polygon","coordinates":[[[0.10000000000000000000000000000000002,0],[1,0],[1,1]]]}',
            False,
        ),
    ],
)
def test_shapes_touch_exactly(one, other, near):
    assert touch(polygons_of(one), polygons_of(other)) is near
    assert touch(polygons_of(other), polygons_of(one)) is near


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_pairs_of_the_area_map(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    shapes = [(r["feature_id"], polygons_of(r["geometry"])) for r in common.area_shapes(spark, data_dir).collect()]
    shapes = [s for s in shapes if s[1]]
    expected = Counter((i, j) for i, a in shapes for j, b in shapes if i < j and touch(a, b))
    found = analytics.area_neighbours(spark, data_dir).collect()
    assert {(r["feature_id"], r["neighbour_id"]) for r in found} == set(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_equals_the_product(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    seen = defaultdict(list)
    for r in common.raw(spark, data_dir).select("id", "scraped_at", "freguesia").collect():
        seen[r["id"]].append((r["scraped_at"], r["freguesia"]))

    def month(t: dt.datetime) -> int:
        return t.year * 12 + t.month

    latest = max(month(t) for rows in seen.values() for t, _ in rows)
    gone, still = defaultdict(Counter), defaultdict(Counter)
    for rows in seen.values():
        last = max(t for t, _ in rows)
        area = min(a for t, a in rows if t == last)
        months = month(last) - month(min(t for t, _ in rows)) + 1
        (gone if month(last) < latest else still)[area][months] += 1
    expected = {}
    for area in gone.keys() | still.keys():
        share, longest = 1.0, max([*gone[area], *still[area]])
        for k in range(1, longest + 1):
            risk = sum(n for c in (gone[area], still[area]) for m, n in c.items() if m >= k)
            share *= 1 - gone[area][k] / risk
            expected[area, k] = (risk, gone[area][k], still[area][k], pytest.approx(share, abs=1e-9))
    found = analytics.listing_survival_by_area(spark, data_dir).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected


def test_bursts_join_failures_less_than_ten_minutes_apart(spark, scratch):
    rng = random.Random(2)
    start, url = dt.datetime(2025, 1, 31, 23, 0), "https://x.example/arrendar-casas/vila/{}/"
    rows = []
    for area in "ab":
        at = start
        for _ in range(80):
            at += dt.timedelta(seconds=rng.choice([0, 5, 599, 600, 601, 4000]))
            rows.append((url.format(area), url.format(area) + rng.choice(["", "pagina-2"]), "failure", None, at))
            rows.append((url.format(area), url.format(area), "success", 1, at))
    expected = []
    for area in "ab":
        for parent, page, status, _, at in rows:
            if status == "failure" and parent == url.format(area):
                if not expected or expected[-1][0] != area or at - expected[-1][2] >= dt.timedelta(minutes=10):
                    expected.append([area, at, at, 0, set()])
                expected[-1][2] = at
                expected[-1][3] += 1
                expected[-1][4].add(page)
    source, paths = os.path.join(scratch, "jobs"), sj.StreamPaths.under(os.path.join(scratch, "run"))
    rng.shuffle(rows)
    for part in (rows[:100], rows[100:]):  # the second run goes on from the first
        spark.createDataFrame(part, schemas.SCRAPE_JOBS).coalesce(1).write.mode("append").parquet(source)
        stream = sj.read_stream(spark, source, schemas.SCRAPE_JOBS)
        found = sj.run_failure_bursts(spark, stream, paths).collect()
    assert sorted(map(tuple, found)) == sorted((*e[:4], len(e[4])) for e in expected)


def test_very_high_prices_have_a_drop(spark):
    times = [dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)]
    rows = [("1", p, "t", [], [], "a", t) for p, t in zip(["2.530€2.450€/mês", "2.450€/mês"], times, strict=True)]
    (found,) = rents.price_drops(spark.createDataFrame(rows, schemas.RAW_LISTINGS)).collect()
    assert found["drop_pct"] == pytest.approx(100 * (25302450 - 2450) / 25302450)


def test_rent_model_of_one_area_or_none(spark):
    fields = "geojson_name string, label double, sqm double, rooms double, has_garage double, has_lift double, is_cave double"
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        x = [float(rng.randint(30, 90)), float(rng.randint(0, 4)), *[float(rng.random() < 0.5) for _ in range(3)]]
        rows.append(("A", 100 + 10 * x[0] + 50 * x[1], *x))
    train = spark.createDataFrame(rows, fields)
    found = {r["term"]: r["coef"] for r in model.fit_rent_model(train).coefficients(spark).collect()}
    assert found["sqm"] == pytest.approx(10) and found["rooms"] == pytest.approx(50)
    estimate = model.fit_rent_model(train).estimate()
    assert train.select(estimate).first()[0] == pytest.approx(rows[0][1])
    none = model.fit_rent_model(train.limit(0))
    assert train.select(none.estimate()).first()[0] is None and none.coefficients(spark).count() == 0


def test_survival_of_an_empty_log(spark):
    assert history.survival(spark.createDataFrame([], schemas.RAW_LISTINGS)).count() == 0
