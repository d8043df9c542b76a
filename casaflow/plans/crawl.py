"""Crawl-health jobs over the job log and the captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators import crawl
from casaflow.plans import common


def child_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All follow-on result pages implied by every page count ever logged."""
    return crawl.logged_child_urls(common.jobs(spark, data_dir))


def url_area_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area slug of every URL in the job log or the captured pages."""
    jobs = common.jobs(spark, data_dir)
    return crawl.url_slugs(
        jobs.select("url"),
        jobs.select(F.col("parent_url").alias("url")),
        common.pages(spark, data_dir).select("url"),
    )


def crawl_outcomes_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl health per area and month: rows, successes, failures, URLs."""
    return crawl.outcomes_by_area_month(common.jobs(spark, data_dir))


def crawl_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed and month, announced result pages without a success row."""
    return crawl.coverage_gaps(common.jobs(spark, data_dir))


def crawl_retry_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs that failed and later succeeded within the same month."""
    return crawl.retry_recoveries(common.jobs(spark, data_dir))
