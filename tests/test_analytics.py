"""Approximate results within their stated bounds, the rent model against a
direct least-squares solve, repost groups against union-find, and the cube
against the filtered summary."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from casaflow.operators import history, report
from casaflow.plans import analytics, common, reporting
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_bounds(spark, folder):
    d = _dir(folder)
    exact = {r.geojson_name: r.n_listings for r in analytics.distinct_listings_per_area(spark, d).collect()}
    est = {r.geojson_name: r.est_listings for r in analytics.approx_distinct_listings_by_area(spark, d).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 1000:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, folder):
    d = _dir(folder)
    mart = common.mart_of(spark, d).where("price is not null")
    prices = {}
    for r in mart.select("geojson_name", "price").collect():
        prices.setdefault(r.geojson_name, []).append(r.price)
    for r in analytics.approx_rent_quantiles_by_area(spark, d).collect():
        vals = sorted(prices[r.geojson_name])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, v
            assert any(abs(rank - q * n) <= tol for rank in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_phrases_within_bounds(spark, folder):
    d = _dir(folder)
    exact = {r.phrase: r.n for r in analytics.detail_phrase_counts(spark, d).collect()}
    total = sum(exact.values())
    got = {r.phrase: r.est_n for r in analytics.approx_top_detail_phrases(spark, d).collect()}
    assert len(got) <= 50
    for p, c in exact.items():
        if c > total / 50:
            assert p in got
    for p, e in got.items():
        assert exact[p] > total / 500
        assert abs(e - exact[p]) <= total / 500


def test_top_phrases_bound_holds_with_few_counters(spark):
    # Many distinct phrases and few counters force the counter decrements.
    rows = [([f"p{i % 7}"] * 3 + [f"rare{i}"],) for i in range(3000)]
    raw = spark.createDataFrame(rows, "detail array<string>").repartition(4)
    from casaflow.operators import sketches

    got = {r.phrase: r.est_n for r in sketches.top_phrases(raw, counters=20, min_share_divisor=50).collect()}
    total = 3000 * 4
    for i in range(7):
        c = sum(3 for j in range(3000) if j % 7 == i)
        assert c - total / 21 <= got[f"p{i}"] <= c


@pytest.mark.parametrize("folder", FOLDERS)
def test_rent_model_matches_least_squares(spark, folder):
    d = _dir(folder)
    rows = common.mart_of(spark, d).where(
        "price is not null and rooms is not null and sqm is not null and has_garage is not null "
        "and has_lift is not null and is_cave is not null"
    ).collect()
    names = sorted({r.geojson_name for r in rows})
    base = names[0]
    X = np.array(
        [
            [1.0, r.sqm, r.rooms, float(r.has_garage), float(r.has_lift), float(r.is_cave)]
            + [1.0 if r.geojson_name == a else 0.0 for a in names[1:]]
            for r in rows
        ]
    )
    y = np.array([float(r.price) for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    terms = ["intercept", "sqm", "rooms", "has_garage", "has_lift", "is_cave"] + [f"area:{a}" for a in names[1:]]
    want = dict(zip(terms, beta))
    got = {r.term: (r.coef, r.n_train) for r in analytics.rent_model_fit(spark, d).collect()}
    assert set(got) == set(want)
    assert f"area:{base}" not in got
    for t, b in want.items():
        assert got[t][0] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[t][1] == len(rows)


def _union_find_groups(raw_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for r in raw_rows:
        if r.id is None or r.freguesia is None:
            continue
        if r.title:
            keys.setdefault(("t", r.freguesia, r.title), set()).add(r.id)
        d = None if r.detail is None else " ".join(x for x in r.detail if x is not None)
        if r.price is not None and d:
            keys.setdefault(("p", r.freguesia, r.price, d), set()).add(r.id)
    linked = set()
    for ids in keys.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
            linked.update((ids[0], other))
    comps = {}
    for x in linked:
        comps.setdefault(find(x), set()).add(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repost_groups_match_union_find(spark, folder):
    d = _dir(folder)
    want = _union_find_groups(common.raw(spark, d).collect())
    got = {r.id: (r.group_id, r.group_size) for r in analytics.repost_groups(spark, d).collect()}
    assert got == want


def test_repost_groups_chain_converges(spark):
    from casaflow.operators import reposts

    # A long chain: id i shares a title with i + 1 (made-up rows).
    rows = []
    for i in range(40):
        rows.append((f"{i:03d}", None, f"t{i}", None, None, "a", None))
        rows.append((f"{i + 1:03d}", None, f"t{i}", None, None, "a", None))
    raw = spark.createDataFrame(rows, "id string, price string, title string, detail array<string>, tags array<string>, freguesia string, scraped_at timestamp_ntz")
    got = {r.id: (r.group_id, r.group_size) for r in reposts.repost_groups(raw).collect()}
    assert got == {f"{i:03d}": ("000", 41) for i in range(41)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_cube_slices_equal_filtered_summary(spark, folder):
    d = _dir(folder)
    cube = reporting.amenity_cube(spark, d).collect()
    mart = common.mart_of(spark, d).cache()
    for g, l, c in itertools.product(report.FILTER_SETTINGS, repeat=3):
        want = {
            r.freguesia: (r.avg_price, r.avg_sqm, r.number_of_listings)
            for r in report.area_summary_filtered(mart, g, l, c).collect()
        }
        got = {
            r.freguesia: (r.avg_price, r.avg_sqm, r.number_of_listings)
            for r in cube
            if (r.garage_filter, r.lift_filter, r.cave_filter) == (g, l, c)
        }
        assert set(got) == set(want)
        for k in want:
            assert got[k][2] == want[k][2]
            for a, b in zip(got[k][:2], want[k][:2]):
                assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)
    mart.unpersist()


def test_rent_estimates_of_all_current_listings(spark, sf001):
    rows = analytics.rent_estimate_per_listing(spark, sf001).collect()
    found = {r.id: r for r in rows}
    assert len(found) == len(rows)
    names = {r.slug: r.geoJSON for r in common.area_map(spark, sf001).collect()}
    state = history.latest_state(common.raw(spark, sf001)).collect()
    last = max((r.last_seen.year, r.last_seen.month) for r in state)
    current = [r for r in state if (r.last_seen.year, r.last_seen.month) == last and r.freguesia in names]
    assert found.keys() == {r.id for r in current}

    def features(r, area):
        known = [r.sqm, r.rooms, r.has_garage, r.has_lift, r.is_cave]
        return None if None in known else [1.0, *map(float, known), *[float(area == a) for a in areas]]

    areas = sorted(names.values())
    mart = common.mart_of(spark, sf001).where("price IS NOT NULL").collect()
    past = [r for r in mart if (r.listing_year, r.listing_month) < last]
    past = [(x, r.price) for r in past if (x := features(r, r.geojson_name))]
    weights, *_ = np.linalg.lstsq(np.array([x for x, _ in past]), np.array([y for _, y in past], float), rcond=None)
    for r in current:
        x = features(r, names[r.freguesia])
        estimate = found[r.id].estimated_price
        assert estimate is None if x is None else estimate == pytest.approx(np.dot(x, weights), rel=1e-6)


def test_repost_groups_with_one_hot_key(spark):
    from casaflow.operators import reposts

    # Made-up rows: a third of the rows share one title in one area, the
    # rest form pairs; the hot key becomes one star, never all pairs.
    hot = [(f"h{i:05d}", None, "same title", None, None, "a", None) for i in range(3000)]
    pairs = []
    for i in range(3000):
        pairs.append((f"p{i:05d}", None, f"t{i // 2}", None, None, "b", None))
    rows = hot + pairs + [(f"s{i}", None, f"u{i}", None, None, "c", None) for i in range(3000)]
    raw = spark.createDataFrame(rows, "id string, price string, title string, detail array<string>, tags array<string>, freguesia string, scraped_at timestamp_ntz")
    edges = reposts.link_edges(raw)
    assert edges.count() == 2999 + 1500
    got = {r.id: (r.group_id, r.group_size) for r in reposts.repost_groups(raw).collect()}
    assert len(got) == 6000
    assert got["h02999"] == ("h00000", 3000)
    assert got["p00003"] == ("p00002", 2)


def test_repost_groups_turns_grow_slowly_with_a_chain(spark):
    from casaflow import session
    from casaflow.operators import reposts

    # Made-up rows: neighbours of a chain share a title.  The smallest id is at one
    # end, and the others fall towards the other end.
    ids = ["000", *[f"{i:03d}" for i in range(60, 0, -1)]]
    rows = [(i, None, f"t{k}", None, None, "a", None) for k, pair in enumerate(zip(ids, ids[1:])) for i in pair]
    raw = spark.createDataFrame(rows, "id string, price string, title string, detail array<string>, tags array<string>, freguesia string, scraped_at timestamp_ntz")
    before = set(os.listdir(session.shared_dir(spark).removeprefix("file:")))
    got = {r.id: (r.group_id, r.group_size) for r in reposts.repost_groups(raw).collect()}
    stored = set(os.listdir(session.shared_dir(spark).removeprefix("file:"))) - before
    assert got == {i: ("000", 61) for i in ids}
    assert len(stored) <= 30
