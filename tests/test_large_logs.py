"""Tables stored as several files, skewed appends, odd pages and clock changes."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from casaflow import schemas
from casaflow.operators import history, pages
from casaflow.plans import reporting, streams
from casaflow.sources import logs


def test_streams_read_folders_of_part_files(spark, sf0001, scratch):
    for name in ("scrape_jobs", "raw_listings"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_done_set, streams.stream_area_month_counts):
        one, several = (sorted(job(spark, d).collect(), key=str) for d in (sf0001, scratch))
        assert one and one == several


def test_one_timestamp_appends_several_files(spark, scratch):
    tables = logs.LogTables.under(scratch)
    logs.init_tables(spark, tables)
    row = {f.name: F.lit(None).cast(f.dataType) for f in schemas.RAW_LISTINGS.fields}
    rows = spark.range(200_000).select(
        *[F.sha2(F.col("id").cast("string"), 256).alias(n) if n == "id" else c.alias(n) for n, c in row.items()]
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        logs.append_listings(rows, tables, dt.datetime(2025, 1, 15))
    finally:
        spark.conf.unset(size)
    files = glob.glob(os.path.join(tables.listings_path, "scrape_month=2025-01-01", "*.parquet"))
    assert len(files) > 1
    assert logs.read_listings(spark, tables).count() == 200_000


def test_odd_sections_and_counts_lose_no_page(spark):
    # A page made up for the test.
    html = (
        "<html><![foo[x]]><span class='breadcrumb-navigation-element-info'>99999999999999</span>"
        "<section class='items-container'><article data-element-id='7'><a class='item-link' title='T'>T</a>"
        "<span class='item-price h2-simulated'>900</span><div class='item-detail-char'>"
        "<span class='item-detail'>T2</span></div></article></section></html>"
    )
    page = spark.createDataFrame([("u", 1, html)], "url string, attempt int, html string")
    scanned = pages.scan_pages(page)
    row = pages.with_goodness(scanned).first()
    assert row["valid"] and row["n_articles"] == 1 and row["page_count"] is None


def test_latest_state_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    try:
        times = [dt.datetime(2025, 3, 30, 1, 30), dt.datetime(2025, 3, 30, 2, 30)]
        rows = [("1", price, None, None, None, "a", t) for price, t in zip(["100", "200"], times, strict=True)]
        raw = spark.createDataFrame(rows, schemas.RAW_LISTINGS)
        assert history.latest_state(raw).first()["last_seen"] == times[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dashboard_agrees_with_the_filtered_summary(spark, sf0001):
    table = reporting.dashboard_from_stored_mart(spark, sf0001).collect()
    summary = reporting.area_summary_filtered(spark, sf0001, "yes", "any", "no").collect()
    assert {(r["freguesia"], r["avg_sqm"]) for r in table} == {(r["freguesia"], r["avg_sqm"]) for r in summary}
    assert all(r["value"] == r["avg_sqm"] for r in table)
