"""Streaming jobs over a folder of tables: each reads one table as a stream,
runs until the files present are processed, and returns its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaflow import schemas, session
from casaflow.plans import common, ingest
from casaflow.sources.logs import LogTables
from casaflow.streaming import jobs as sj


def _source(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table as a stream: all part files of its folder, or its one file."""
    path = f"{data_dir}/{name}.parquet"
    session.use_disk_state(spark)
    if sj.is_folder(spark, path):
        return sj.read_stream(spark, path, schema)
    # Spark streams folders only, so one file is picked from its folder by name.
    return sj.read_stream(spark, data_dir, schema, glob=f"{name}.parquet")


def _paths(spark: SparkSession, name: str) -> sj.StreamPaths:
    return sj.StreamPaths.under(common.work_dir(spark, name))


def stream_snapshot_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings continuously as captured pages arrive."""
    src = _source(spark, data_dir, "page_snapshots", schemas.PAGE_SNAPSHOTS)
    return sj.run_snapshot_listings(spark, src, _paths(spark, "stream-listings"))


def stream_area_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sightings and average rent per area slug and month."""
    src = _source(spark, data_dir, "raw_listings", schemas.RAW_LISTINGS)
    return sj.run_area_month_counts(spark, src, _paths(spark, "stream-area-month"))


def stream_done_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """This month's done set maintained while job-log rows stream in."""
    src = _source(spark, data_dir, "scrape_jobs", schemas.SCRAPE_JOBS)
    return sj.run_done_set(spark, src, _paths(spark, "stream-done"), common.RUN_AS_OF)


def stream_capture_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly capture health over page snapshots read as a stream."""
    src = _source(spark, data_dir, "page_snapshots", schemas.PAGE_SNAPSHOTS)
    return sj.run_capture_health(spark, src, _paths(spark, "stream-health"))


def crawl_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of failed pages per area, the sign of a portal that blocks the crawler."""
    src = _source(spark, data_dir, "scrape_jobs", schemas.SCRAPE_JOBS)
    return sj.run_failure_bursts(spark, src, _paths(spark, "stream-bursts"))


def stream_capture_log_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured pages paired with their job-log rows, to find pages that no run
    logged.  The job log is the stored one and what this month's run adds."""
    logs = LogTables.under(common.work_dir(spark, "logs"), history=data_dir)
    ingest.run_ingest(
        spark,
        common.pages(spark, data_dir),
        common.area_map(spark, data_dir),
        logs,
        common.RUN_AS_OF,
        common.PORTAL_BASE_URL,
        common.MUNICIPALITY,
    )
    pages = _source(spark, data_dir, "page_snapshots", schemas.PAGE_SNAPSHOTS)
    jobs = _source(spark, data_dir, "scrape_jobs", schemas.SCRAPE_JOBS)
    added = sj.read_stream(spark, logs.jobs_path, schemas.SCRAPE_JOBS)
    jobs = jobs.union(added.select(jobs.columns))
    return sj.run_logged_pages(spark, pages, jobs, _paths(spark, "stream-logged"))


def stream_delisting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that haven't been seen for 45 days as the raw log streams in."""
    src = _source(spark, data_dir, "raw_listings", schemas.RAW_LISTINGS)
    return sj.run_delisting_alerts(spark, src, _paths(spark, "stream-delisted"))


def stream_sighting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated raw rows dropped as the log streams, first copy kept."""
    src = _source(spark, data_dir, "raw_listings", schemas.RAW_LISTINGS)
    return sj.run_sighting_dedup(spark, src, _paths(spark, "stream-dedup"))


def stream_mart_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing mart kept current as raw rows stream in."""
    src = _source(spark, data_dir, "raw_listings", schemas.RAW_LISTINGS)
    return sj.run_mart_append(spark, src, common.area_map(spark, data_dir), _paths(spark, "stream-mart"))
