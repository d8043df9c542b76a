"""Streams that pair or expire rows, and tables replaced as a whole, against
plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from casaflow import schemas
from casaflow.plans import common, ingest, streams
from casaflow.sources import logs as logstore
from casaflow.streaming import jobs as sj

DAY = dt.timedelta(hours=24)


def paired(pages: list[tuple], jobs: list[tuple]) -> set[tuple]:
    """(url, attempt, fetched_at, logged_at, status) of every page."""
    by_url: dict[str, list[tuple]] = {}
    for url, status, at in jobs:
        by_url.setdefault(url, []).append((at, status != "success"))
    found = set()
    for url, attempt, fetched in pages:
        own = min([j for j in by_url.get(url, []) if fetched <= j[0] <= fetched + DAY], default=None)
        status = own and ("failure" if own[1] else "success")
        found.add((url, attempt, fetched, own and own[0], status))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_captured_pages_find_their_job_rows(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = common.pages(spark, data_dir).select("url", "attempt", "fetched_at").collect()
    jobs = common.jobs(spark, data_dir).select("url", "status", "scraped_at")
    jobs = jobs.union(ingest.ingest_job_log_rows(spark, data_dir).select("url", "status", "scraped_at")).collect()
    found = streams.stream_capture_log_match(spark, data_dir).collect()
    assert len(found) == len({tuple(p) for p in pages})
    assert set(map(tuple, found)) == paired(pages, jobs)


def test_a_late_job_row_corrects_an_unlogged_page(spark, scratch):
    at = dt.datetime(2025, 1, 14, 12)
    pages = [("u", 1, at, None), ("u", 2, at + DAY, None), ("v", 1, at, None)]
    first = [("p", "u", "failure", None, at + 2 * DAY), ("p", "u", "success", 3, at + 2 * DAY)]
    late = [("p", "v", "failure", None, at + DAY), ("p", "v", "success", 1, at - DAY)]
    folders = {name: os.path.join(scratch, name) for name in ("pages", "jobs")}
    spark.createDataFrame(pages, schemas.PAGE_SNAPSHOTS).write.parquet(folders["pages"])
    results = []
    for rows in (first, late):  # the second run goes on from the first
        spark.createDataFrame(rows, schemas.SCRAPE_JOBS).write.mode("append").parquet(folders["jobs"])
        source = sj.read_stream(spark, folders["pages"], schemas.PAGE_SNAPSHOTS)
        jobs = sj.read_stream(spark, folders["jobs"], schemas.SCRAPE_JOBS)
        found = sj.run_logged_pages(spark, source, jobs, sj.StreamPaths.under(os.path.join(scratch, "run")))
        results.append({(r["url"], r["attempt"]): (r["logged_at"], r["status"]) for r in found.collect()})
    seen = (at + 2 * DAY, "success")
    assert results[0] == {("u", 1): (None, None), ("u", 2): seen, ("v", 1): (None, None)}
    assert results[1] == results[0] | {("v", 1): (at + DAY, "failure")}


def test_alerts_stand_until_a_listing_returns(spark, scratch):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(80):
        for day in rng.sample(range(300), rng.randint(1, 6)):
            rows.append((f"id{i}", "1", "t", [], [], rng.choice("ab"), start + day * DAY))
    rows.append(("id0", "1", "t", [], [], "a", start + 300 * DAY))
    rows.append(("edge", "1", "t", [], [], "b", start + 255 * DAY))
    rng.shuffle(rows)
    source, paths = os.path.join(scratch, "raw"), sj.StreamPaths.under(os.path.join(scratch, "run"))
    done: list[tuple] = []
    for part in (rows[:150], rows[150:]):
        spark.createDataFrame(part, schemas.RAW_LISTINGS).coalesce(1).write.mode("append").parquet(source)
        found = sj.run_delisting_alerts(spark, sj.read_stream(spark, source, schemas.RAW_LISTINGS), paths)
        done += part
        last: dict[str, tuple] = {}
        for r in done:
            last[r[0]] = max(last.get(r[0], (r[6], -999)), (r[6], -ord(r[5])))
        present = max(t for t, _ in last.values())
        expected = {(i, chr(-a), t, t + 45 * DAY) for i, (t, a) in last.items() if t + 45 * DAY <= present}
        assert set(map(tuple, found.collect())) == expected


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    logstore.overwrite(spark.range(5), path)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        logstore.overwrite(broken, path)
    assert spark.read.parquet(path).count() == 5
    # A table may also be replaced by rows read from itself.
    assert logstore.overwrite(spark.read.parquet(path).where("id > 2"), path).count() == 2
