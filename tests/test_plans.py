"""Plan shapes: broadcasts where the dimension is small, no Python in the
cleaning and dashboard plans, pruning of the month-partitioned log, and a
pre-shuffle limit for the top-k report."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from casaflow.operators import frontier
from casaflow.plans import analytics, common, reporting
from casaflow.sources import logs as logstore

PYTHON_NODES = re.compile(r"MapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_mart_broadcasts_the_area_map(spark, sf001):
    plan = plan_of(common.mart_of(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_cleaning_and_dashboard_plans_stay_in_the_jvm(spark, sf001):
    for df in (
        common.staging_of(spark, sf001),
        reporting.area_summary_filtered(spark, sf001, garage="yes", lift="no"),
        reporting.amenity_cube(spark, sf001),
        reporting.area_metric_long(spark, sf001),
        reporting.area_map_metric_layer(spark, sf001),
        reporting.area_boundary_geojson(spark, sf001),
        analytics.area_month_trend(spark, sf001),
        analytics.listing_latest_state(spark, sf001),
    ):
        assert not PYTHON_NODES.search(plan_of(df))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reporting.area_summary_filtered(spark, sf001))
    read = re.search(r"ReadSchema: (struct<[^ ]*>)", plan).group(1)
    assert "title" not in read and "tags" not in read and "scraped_at" not in read


def test_done_set_reads_one_month_partition(spark, sf001, scratch):
    logs = logstore.LogTables.under(scratch)
    logstore.init_tables(spark, logs)
    logstore.append_jobs(common.jobs(spark, sf001), logs)
    as_of = dt.datetime(2025, 1, 15)
    jobs = logstore.read_jobs(spark, logs, month=dt.date(2025, 1, 1))
    done = frontier.done_set(jobs, as_of)
    plan = plan_of(done)
    assert re.search(r"PartitionFilters: \[[^\]]*scrape_month", plan)
    full = frontier.done_set(logstore.read_jobs(spark, logs), as_of)
    assert sorted(done.collect()) == sorted(full.collect())


def test_top_rents_limits_rows_before_the_shuffle(spark, sf001):
    df = analytics.top_rents_per_area(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)
