"""The resumable ingest against a plain sequential crawl written here, and
its laws: re-running in the same month adds nothing for finished URLs."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from casaflow import schemas
from casaflow.functions import htmlscan
from casaflow.operators import frontier
from casaflow.plans import common, ingest
from casaflow.sources import logs as logstore
from tests.conftest import data_root

AS_OF = common.RUN_AS_OF
BASE = common.PORTAL_BASE_URL + "/" + common.MUNICIPALITY + "/"


def sequential_crawl(data_dir: str):
    """The crawl as a loop over URLs, one page at a time."""
    jobs = pq.read_table(os.path.join(data_dir, "scrape_jobs.parquet")).to_pylist()
    snaps = pq.read_table(os.path.join(data_dir, "page_snapshots.parquet")).to_pylist()
    areas = pq.read_table(os.path.join(data_dir, "area_map.parquet")).to_pylist()
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    done = {}
    for j in jobs:
        if j["status"] == "success" and start <= j["scraped_at"] < end:
            key = (j["scraped_at"], -math.inf if j["page_count"] is None else j["page_count"])
            if j["url"] not in done or key > done[j["url"]][0]:
                done[j["url"]] = (key, j["page_count"])
    by_url = {}
    for s in snaps:
        by_url.setdefault(s["url"], {})[s["attempt"]] = s["html"]

    def choose(url):
        for a in (1, 2, 3):
            html = by_url.get(url, {}).get(a)
            if a not in by_url.get(url, {}) or html is None:
                continue
            s = htmlscan.scan(html)
            texts = s["count_texts"]
            ok = bool(texts) and all(re.fullmatch(r"[0-9]+", t) for t in texts)
            if ok and s["has_article"] and s["has_detail"]:
                return math.ceil(min(int(t) for t in texts) / 30), s
        return None

    listings, job_rows = [], []

    def process(url, parent, is_seed):
        if not any(a in by_url.get(url, {}) for a in (1, 2, 3)):
            return None
        c = choose(url)
        items = c[1]["items"] if c else None
        ok = bool(items) and all(i["price"] is not None and i["title"] is not None for i in items)
        if ok:
            for i in items:
                listings.append((i["id"], i["price"], i["title"], tuple(i["detail"]), tuple(i["tags"]), url.split("/")[5]))
        job_rows.append((parent, url, "success" if ok else "failure", c[0] if (c and is_seed) else None))
        return c

    seeds = sorted({a["slug"] for a in areas if a["slug"] is not None})
    for slug in seeds:
        seed = BASE + slug + "/"
        if seed in done:
            pc = done[seed][1]
        else:
            c = process(seed, seed, True)
            pc = c[0] if c else None
        if pc and pc >= 2:
            for n in range(2, pc + 1):
                child = f"{seed}pagina-{n}"
                if child not in done:
                    process(child, seed, False)
    return listings, job_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_sequential_crawl(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want_listings, want_jobs = sequential_crawl(data_dir)
    run = ingest._run(spark, data_dir)
    got_listings = [
        (r.id, r.price, r.title, tuple(r.detail), tuple(r.tags), r.freguesia) for r in run.listings.collect()
    ]
    got_jobs = [(r.parent_url, r.url, r.status, r.page_count) for r in run.jobs.collect()]
    assert Counter(got_listings) == Counter(want_listings)
    assert Counter(got_jobs) == Counter(want_jobs)
    assert {r.scraped_at for r in run.jobs.collect()} == {AS_OF}
    summary = {r.metric: r.value for r in ingest.ingest_run_summary(spark, data_dir).collect()}
    assert summary["new_listings"] == len(want_listings)
    assert summary["new_success_rows"] + summary["new_failure_rows"] == len(want_jobs)


def test_second_run_in_same_month_adds_nothing_for_finished_urls(spark, sf0001, scratch):
    logs = logstore.LogTables.under(scratch, history=sf0001)
    args = (
        common.pages(spark, sf0001),
        common.area_map(spark, sf0001),
        logs,
        AS_OF,
        common.PORTAL_BASE_URL,
        common.MUNICIPALITY,
    )
    first = ingest.run_ingest(spark, *args)
    ok_urls = {r.url for r in first.jobs.collect() if r.status == "success"}
    assert ok_urls
    second = ingest.run_ingest(spark, *args)
    assert not ok_urls & {r.url for r in second.jobs.collect()}
    assert second.listings.count() == 0
    stored = logstore.read_listings(spark, logstore.LogTables.under(scratch)).count()
    assert stored == first.listings.count()


def test_stop_and_restart_gives_the_listings_of_one_run(spark, sf001, scratch):
    res = {r.run: r for r in ingest.ingest_restart_after_stop(spark, sf001).collect()}
    assert res[2].redone_success_urls == 0
    whole = ingest._plan(spark, sf001).listings().count()
    assert res[1].listings + res[2].listings == whole


def _jobs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SCRAPE_JOBS)


def test_done_set_rules(spark):
    t = dt.datetime
    rows = [
        ("p", "a", "success", 4, t(2025, 1, 2)),
        ("p", "a", "success", 2, t(2025, 1, 9)),
        ("p", "b", "success", 3, t(2025, 1, 3)),
        ("p", "b", "failure", None, t(2025, 1, 4)),
        ("p", "c", "success", 5, t(2024, 12, 31, 23, 59, 59)),
        ("p", "d", "Success", 5, t(2025, 1, 3)),
        ("p", "e", "success", None, t(2025, 1, 5)),
        ("p", "e", "success", 7, t(2025, 1, 5)),
        ("p", "f", "success", 1, t(2025, 1, 31, 23, 0)),
    ]
    got = {r.url: r.page_count for r in frontier.done_set(_jobs_df(spark, rows), AS_OF).collect()}
    assert got == {"a": 2, "b": 3, "e": 7, "f": 1}


def test_child_urls_guard_small_counts(spark):
    df = spark.createDataFrame([("s/", None), ("t/", 0), ("u/", 1), ("v/", 3)], "parent_url string, page_count int")
    got = sorted(r.url for r in frontier.child_urls(df).collect())
    assert got == ["v/pagina-2", "v/pagina-3"]


def test_empty_logs_are_made_without_python_workers(spark):
    for schema in (schemas.RAW_LISTINGS, schemas.SCRAPE_JOBS):
        empty = logstore._no_rows(spark, schema)
        assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in schema]
        assert "RDD" not in empty._jdf.queryExecution().optimizedPlan().toString()
        assert empty.isEmpty()


def test_log_tables_init_creates_once_and_keeps_rows(spark, sf0001, scratch):
    logs = logstore.LogTables.under(scratch)
    assert len(logstore.init_tables(spark, logs)) == 2
    logstore.append_jobs(common.jobs(spark, sf0001), logs)
    assert logstore.init_tables(spark, logs) == []
    counts = {r.table_name: r.row_count for r in ingest.init_and_count(spark, logs).collect()}
    assert counts == {"raw_listings": 0, "scrape_jobs": common.jobs(spark, sf0001).count()}
    months = {p for p in os.listdir(logs.jobs_path) if p.startswith(schemas.MONTH_PARTITION)}
    assert len(months) > 1


def test_mart_export_replaces(spark, sf0001, scratch):
    mart = common.mart_of(spark, sf0001)
    target = os.path.join(scratch, "export")
    logstore.export_mart(mart, target)
    again = logstore.export_mart(mart, target)
    assert again.count() == mart.count()


def test_monthly_refresh_reports_the_grown_log(spark, sf001):
    from pyspark.sql import functions as F

    from casaflow.operators import report, staging

    got = {r.freguesia: r for r in ingest.monthly_refresh_end_to_end(spark, sf001).collect()}
    new = ingest._plan(spark, sf001).listings().withColumn(
        "scraped_at", F.lit(AS_OF).cast("timestamp_ntz")
    )
    grown = common.raw(spark, sf001).unionByName(new)
    mart = staging.build_mart(staging.clean_listings(grown), common.area_map(spark, sf001))
    want = {r.freguesia: r for r in report.area_summary_filtered(mart).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k].number_of_listings == want[k].number_of_listings
        assert got[k].avg_price == pytest.approx(want[k].avg_price)


def test_two_refreshes_do_not_double_the_models(spark, sf0001, scratch):
    models = logstore.ModelTables.under(scratch)
    raw = common.raw(spark, sf0001)
    areas = common.area_map(spark, sf0001)
    _, first = ingest.rebuild_models(spark, raw, areas, models)
    n = first.count()
    stg, second = ingest.rebuild_models(spark, raw, areas, models)
    assert second.count() == n
    assert stg.count() == raw.count()


def test_new_month_makes_every_seed_pending(spark, sf0001):
    from casaflow.operators import frontier as fr

    seeds = fr.seed_urls(common.area_map(spark, sf0001), common.PORTAL_BASE_URL, common.MUNICIPALITY)
    done = fr.done_set(common.jobs(spark, sf0001), dt.datetime(2025, 2, 1))
    assert fr.pending(seeds, done).count() == seeds.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from casaflow.operators import history, report, staging

    raw = common.raw(spark, sf001)
    areas = common.area_map(spark, sf001)
    for parts in (1, 7):
        shuffled = raw.repartition(parts)
        a = sorted(report.area_summary(staging.build_mart(staging.clean_listings(shuffled), areas)).collect())
        b = sorted(report.area_summary(staging.build_mart(staging.clean_listings(raw), areas)).collect())
        assert [(r.freguesia, r.number_of_listings) for r in a] == [(r.freguesia, r.number_of_listings) for r in b]
        assert sorted(history.latest_state(shuffled).collect()) == sorted(history.latest_state(raw).collect())


def _clean_price(text):
    if text is None:
        return None
    digits = re.sub(r"[^0-9]", "", text)
    if not digits or int(digits) > 2147483647:
        return None
    return int(digits)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_listing_changes_match_plain_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    run_rows, _ = sequential_crawl(data_dir)
    raw = pq.read_table(os.path.join(data_dir, "raw_listings.parquet")).to_pylist()
    dec = [r for r in raw if dt.datetime(2024, 12, 1) <= r["scraped_at"] < dt.datetime(2025, 1, 1)]
    run_price, run_areas = {}, {}
    for lid, price, _t, _d, _g, area in run_rows:
        p = _clean_price(price)
        if p is not None:
            run_price[lid] = min(run_price.get(lid, p), p)
        run_price.setdefault(lid, None)
        run_areas.setdefault(area, set()).add(lid)
    prev_price, prev_areas = {}, {}
    for lid in {r["id"] for r in dec}:
        rows = [r for r in dec if r["id"] == lid]
        latest = max(r["scraped_at"] for r in rows)
        prices = [_clean_price(r["price"]) for r in rows if r["scraped_at"] == latest]
        known = [p for p in prices if p is not None]
        prev_price[lid] = min(known) if known else None
    for r in dec:
        prev_areas.setdefault(r["freguesia"], set()).add(r["id"])
    want = {}
    for area in set(run_areas) | set(prev_areas):
        ids = run_areas.get(area, set())
        want[area] = (
            sum(1 for i in ids if i not in prev_price),
            sum(1 for i in prev_areas.get(area, set()) if i not in run_price),
            sum(
                1
                for i in ids
                if i in prev_price
                and run_price[i] is not None
                and prev_price[i] is not None
                and run_price[i] != prev_price[i]
            ),
        )
    got = {r.freguesia: (r.n_new, r.n_gone, r.n_repriced) for r in ingest.run_listing_changes(spark, data_dir).collect()}
    assert got == want


def test_crash_between_appends_repeats_listings(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from casaflow.operators import frontier as fr

    logs = logstore.LogTables.under(scratch, history=sf0001)
    pages, areas = common.pages(spark, sf0001), common.area_map(spark, sf0001)
    logstore.init_tables(spark, logs)
    plan = fr.plan_ingest(pages, areas, logstore.read_jobs(spark, logs), AS_OF, common.PORTAL_BASE_URL, common.MUNICIPALITY)
    first = plan.listings().withColumn("scraped_at", F.lit(AS_OF).cast("timestamp_ntz"))
    n = first.count()
    logstore.append_listings(first, logs)  # the run stops here, before its job rows
    rerun = ingest.run_ingest(spark, pages, areas, logs, AS_OF, common.PORTAL_BASE_URL, common.MUNICIPALITY)
    assert rerun.listings.count() == n
    assert logstore.read_listings(spark, logstore.LogTables.under(scratch)).count() == 2 * n


def test_log_roundtrip_keeps_arrays_and_months(spark, sf0001):
    from casaflow.plans import ingest as ing

    out = {r.table_name: r for r in ing.log_append_roundtrip(spark, sf0001).collect()}
    raw = common.raw(spark, sf0001)
    assert out["raw_listings"].row_count == 2 * raw.count()
    logs = logstore.LogTables.under(common.work_dir(spark, "arrays"))
    logstore.init_tables(spark, logs)
    logstore.append_listings(raw, logs)
    back = logstore.read_listings(spark, logs)
    assert dict(back.dtypes)["detail"] == "array<string>" and dict(back.dtypes)["tags"] == "array<string>"
    key = ["id", "price", "title", "detail", "tags", "freguesia", "scraped_at"]
    assert back.select(*key).exceptAll(raw.select(*key)).count() == 0
