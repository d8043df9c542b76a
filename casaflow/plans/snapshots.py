"""Jobs over the captured result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators import crawl, frontier
from casaflow.operators import pages as pg
from casaflow.plans import common


def _scanned(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    snaps = common.pages(spark, data_dir).select("url", "attempt", *extra, "html")
    return pg.scan_pages(snaps)


def snapshot_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured page read with its fixed schema and described without
    parsing: size in characters and whether the fetch timed out."""
    return common.pages(spark, data_dir).select(
        "url",
        "attempt",
        "fetched_at",
        F.length("html").cast("bigint").alias("html_chars"),
        F.col("html").isNull().alias("is_timeout"),
    )


def snapshot_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages each captured page announces, from its count elements."""
    return pg.page_counts(_scanned(spark, data_dir))


def snapshot_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each captured page has a listing article and a detail span."""
    return pg.validity(_scanned(spark, data_dir))


def snapshot_container_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each captured page has a listing container, and its article count."""
    return pg.container_found(_scanned(spark, data_dir))


def snapshot_listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing article inside the container of every captured page."""
    return pg.extract_listings(_scanned(spark, data_dir))


def first_good_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured URL, the first of at most three attempts that loaded, has
    a readable listing count and is a valid result page."""
    return pg.first_good_attempt(_scanned(spark, data_dir))


def snapshot_attempt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture health per URL: attempts, timeouts, time span, chosen attempt."""
    return pg.attempt_stats(_scanned(spark, data_dir, "fetched_at"))


def page_listing_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen result pages holding fewer than a full page of listings
    although they are not their area's last page."""
    return pg.listing_count_check(_scanned(spark, data_dir))


def listing_capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings each area announces against those found on its captured pages."""
    seeds = frontier.seed_urls(
        common.area_map(spark, data_dir), common.PORTAL_BASE_URL, common.MUNICIPALITY
    )
    return crawl.capture_completeness(_scanned(spark, data_dir), seeds)
