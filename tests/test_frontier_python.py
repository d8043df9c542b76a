"""Frontier and capture-health jobs against plain Python over the same
tables (the per-page facts come from the scanner; everything the jobs
derive from them is recomputed here by loops)."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from casaflow.functions import htmlscan
from casaflow.plans import common, ingest, snapshots
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _load(data_dir):
    snaps = pq.read_table(os.path.join(data_dir, "page_snapshots.parquet")).to_pylist()
    jobs = pq.read_table(os.path.join(data_dir, "scrape_jobs.parquet")).to_pylist()
    areas = pq.read_table(os.path.join(data_dir, "area_map.parquet")).to_pylist()
    return snaps, jobs, areas


def _good(html):
    if html is None:
        return False, None, None
    s = htmlscan.scan(html)
    texts = s["count_texts"]
    ok = bool(texts) and all(re.fullmatch(r"[0-9]+", t) for t in texts)
    count = math.ceil(min(int(t) for t in texts) / 30) if ok else None
    return ok and s["has_article"] and s["has_detail"], count, s


def _chosen(snaps):
    by_url = {}
    for r in snaps:
        by_url.setdefault(r["url"], []).append(r)
    chosen = {}
    for url, rows in by_url.items():
        best = None
        for r in sorted(rows, key=lambda r: r["attempt"]):
            if 1 <= r["attempt"] <= 3:
                good, count, s = _good(r["html"])
                if good:
                    best = (r["attempt"], count, s)
                    break
        chosen[url] = best
    return chosen


def _done(jobs):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    done = {}
    for j in jobs:
        if j["status"] == "success" and start <= j["scraped_at"] < end:
            key = (j["scraped_at"], -math.inf if j["page_count"] is None else j["page_count"])
            if j["url"] not in done or key > done[j["url"]][0]:
                done[j["url"]] = (key, j["page_count"])
    return {u: v[1] for u, v in done.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolved_counts_and_pending_children(spark, folder):
    d = os.path.join(data_root(), folder)
    snaps, jobs, areas = _load(d)
    chosen = _chosen(snaps)
    done = _done(jobs)
    base = common.PORTAL_BASE_URL + "/" + common.MUNICIPALITY + "/"
    want_resolved, want_children = {}, set()
    for slug in {a["slug"] for a in areas if a["slug"] is not None}:
        seed = base + slug + "/"
        if seed in done:
            want_resolved[seed] = (done[seed], "logged")
        elif chosen.get(seed):
            want_resolved[seed] = (chosen[seed][1], "fresh")
        else:
            want_resolved[seed] = (None, "none")
        n = want_resolved[seed][0]
        for k in range(2, (n or 0) + 1):
            child = f"{seed}pagina-{k}"
            if child not in done:
                want_children.add((seed, child, k))
    got = {r.url: (r.page_count, r.count_source) for r in ingest.resolved_parent_page_counts(spark, d).collect()}
    assert got == want_resolved
    kids = {(r.parent_url, r.url, r.page_number) for r in ingest.pending_child_urls(spark, d).collect()}
    assert kids == want_children


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_count_check(spark, folder):
    d = os.path.join(data_root(), folder)
    snaps, _, _ = _load(d)
    chosen = _chosen(snaps)
    want = {}
    for url, c in chosen.items():
        if c is None or not c[2]["has_container"]:
            continue
        m = re.search(r"pagina-([0-9]+)$", url)
        page = int(m.group(1)) if m else 1
        parts = url.split("/")
        seed = "/".join(parts[:6]) + "/" if len(parts) >= 6 else None
        area_pages = chosen[seed][1] if seed in chosen and chosen[seed] else None
        n = c[2]["n_articles"]
        want[url] = (page, n, area_pages, n < 30 and area_pages is not None and page < area_pages)
    got = {r.url: (r.page_number, r.n_articles, r.area_pages, r.short) for r in snapshots.page_listing_count_check(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_attempt_stats(spark, folder):
    d = os.path.join(data_root(), folder)
    snaps, _, _ = _load(d)
    by_url = {}
    for r in snaps:
        by_url.setdefault(r["url"], []).append(r)
    want = {}
    for url, rows in by_url.items():
        goods = {r["attempt"]: _good(r["html"])[0] for r in rows}
        in_range = [a for a, g in goods.items() if g and 1 <= a <= 3]
        want[url] = (
            len(rows),
            sum(1 for r in rows if r["html"] is None),
            min(r["fetched_at"] for r in rows),
            max(r["fetched_at"] for r in rows),
            min(in_range) if in_range else None,
            not in_range and any(g and a > 3 for a, g in goods.items()),
        )
    got = {
        r.url: (r.n_attempts, r.n_timeouts, r.first_fetched_at, r.last_fetched_at, r.chosen_attempt, r.late_good)
        for r in snapshots.snapshot_attempt_stats(spark, d).collect()
    }
    assert got == want
