"""Streaming jobs give the batch answer across batch boundaries and a stop
and restart on the same checkpoint."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from casaflow import schemas, session
from casaflow.operators import pages as pg
from casaflow.plans import common
from casaflow.streaming import jobs as sj


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _rows(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect())


def test_dedup_and_mart_survive_restart(spark, odd, scratch):
    parts = _split(os.path.join(odd, "raw_listings.parquet"), os.path.join(scratch, "parts"), 3)
    incoming = os.path.join(scratch, "incoming")
    dedup_paths = sj.StreamPaths.under(os.path.join(scratch, "dedup"))
    mart_paths = sj.StreamPaths.under(os.path.join(scratch, "mart"))
    counts_paths = sj.StreamPaths.under(os.path.join(scratch, "counts"))
    area_map = common.area_map(spark, odd)
    for upto in (1, 3):
        _stage(parts, incoming, upto)
        src = sj.read_stream(spark, incoming, schemas.RAW_LISTINGS, files_per_batch=1)
        dedup = sj.run_sighting_dedup(spark, src, dedup_paths)
        mart = sj.run_mart_append(spark, src, area_map, mart_paths)
        counts = sj.run_area_month_counts(spark, src, counts_paths)

    raw = common.raw(spark, odd)
    cols = [f.name for f in schemas.RAW_LISTINGS.fields]
    assert _rows(dedup, cols) == Counter(set(_rows(raw, cols)))
    mart_cols = [f.name for f in schemas.MART.fields]
    assert _rows(mart, mart_cols) == _rows(common.mart_of(spark, odd), mart_cols)
    want = {
        (r.freguesia, r.listing_year, r.listing_month): (r.n_sightings, r.avg_price)
        for r in sj.area_month_counts(raw).collect()
    }
    got = {
        (r.freguesia, r.listing_year, r.listing_month): (r.n_sightings, r.avg_price)
        for r in counts.collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert (got[k][1] is None and want[k][1] is None) or abs(got[k][1] - want[k][1]) < 1e-6


def test_snapshot_listings_and_health_survive_restart(spark, sf0001, scratch):
    parts = _split(os.path.join(sf0001, "page_snapshots.parquet"), os.path.join(scratch, "parts"), 2)
    incoming = os.path.join(scratch, "incoming")
    lp = sj.StreamPaths.under(os.path.join(scratch, "listings"))
    hp = sj.StreamPaths.under(os.path.join(scratch, "health"))
    for upto in (1, 2):
        _stage(parts, incoming, upto)
        src = sj.read_stream(spark, incoming, schemas.PAGE_SNAPSHOTS, files_per_batch=1)
        listings = sj.run_snapshot_listings(spark, src, lp)
        health = sj.run_capture_health(spark, src, hp)
    pages = common.pages(spark, sf0001)
    cols = ["url", "attempt", "position", "id", "price", "title", "detail", "tags", "freguesia"]
    assert _rows(listings, cols) == _rows(pg.extract_listings(pg.scan_pages(pages.select("url", "attempt", "html"))), cols)
    hcols = ["window_start", "window_end", "n_attempts", "n_timeouts", "n_not_good"]
    assert _rows(health, hcols) == _rows(sj.capture_health_hourly(pages), hcols)


def test_capture_health_stream_gets_pages_in_small_batches(spark, scratch, monkeypatch):
    spark.conf.unset(session.BATCH_LIMIT)
    incoming = os.path.join(scratch, "incoming")
    spark.range(60, numPartitions=1).selectExpr(
        "concat('u', id) url", "1 attempt", "timestamp_ntz'2025-01-03 08:00:00' fetched_at", "repeat('x', 100000) html"
    ).write.parquet(incoming)
    scanner = pg._scanner

    def checked(keep):
        scan = scanner(keep)

        def small(batches):
            for batch in batches:
                assert batch.nbytes < 1_500_000, f"a batch of {batch.nbytes} bytes"
                yield from scan(iter([batch]))

        return small

    monkeypatch.setattr(pg, "_scanner", checked)
    src = sj.read_stream(spark, incoming, schemas.PAGE_SNAPSHOTS)
    health = sj.run_capture_health(spark, src, sj.StreamPaths.under(os.path.join(scratch, "health")))
    assert [(r.n_attempts, r.n_timeouts, r.n_not_good) for r in health.collect()] == [(60, 0, 60)]


def test_done_set_stream_matches_batch(spark, odd, scratch):
    from casaflow.operators import frontier

    parts = _split(os.path.join(odd, "scrape_jobs.parquet"), os.path.join(scratch, "parts"), 3)
    incoming = os.path.join(scratch, "incoming")
    paths = sj.StreamPaths.under(os.path.join(scratch, "done"))
    results = []
    for upto in (2, 3):
        _stage(parts, incoming, upto)
        src = sj.read_stream(spark, incoming, schemas.SCRAPE_JOBS, files_per_batch=1)
        got = sj.run_done_set(spark, src, paths, common.RUN_AS_OF)
        results.append((got, _rows(got, ["url", "page_count"])))
    want = frontier.done_set(common.jobs(spark, odd), common.RUN_AS_OF)
    assert _rows(got, ["url", "page_count"]) == _rows(want, ["url", "page_count"])

    # Earlier results stay readable, and one that is still being written is left out.
    assert all(_rows(df, ["url", "page_count"]) == rows for df, rows in results)
    os.makedirs(os.path.join(paths.sink, "result-999999999999-unfinished"))
    latest = sj.read_result(spark, paths, got.schema)
    assert _rows(latest, ["url", "page_count"]) == results[-1][1]
