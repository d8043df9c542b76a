"""Crawl health from the job log and the captured pages: outcomes, gaps and recoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions.clean import listing_month, listing_year
from casaflow.functions.urls import PAGE_SUFFIX, area_of, page_number_of, page_url
from casaflow.operators import frontier, pages
from casaflow.session import materialize


def _job_month(df: DataFrame) -> list:
    return [listing_year("scraped_at").alias("job_year"), listing_month("scraped_at").alias("job_month")]


def logged_child_urls(jobs: DataFrame) -> DataFrame:
    """Every follow-on page implied by any page count ever logged for a seed."""
    pairs = (
        jobs.where((F.col("url") == F.col("parent_url")) & (F.col("page_count") >= 2))
        .select("parent_url", "page_count")
        .distinct()
    )
    return frontier.child_urls(pairs).select("parent_url", "page_count", F.col("page_number").cast("int"), "url")


def url_slugs(*url_columns: DataFrame) -> DataFrame:
    """Distinct URLs of the given single-column frames with their area slug."""
    urls = url_columns[0]
    for more in url_columns[1:]:
        urls = urls.unionByName(more)
    return urls.where(F.col("url").isNotNull()).distinct().select("url", area_of("url").alias("slug"))


def outcomes_by_area_month(jobs: DataFrame) -> DataFrame:
    """Rows, successes, failures and URLs covered per slug and month."""
    ok = F.col("status") == frontier.SUCCESS
    return jobs.groupBy(area_of("url").alias("slug"), *_job_month(jobs)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(ok, 1)).alias("n_success_rows"),
        F.count(F.when(F.col("status") == frontier.FAILURE, 1)).alias("n_failure_rows"),
        F.countDistinct("url").alias("n_urls"),
        F.countDistinct(F.when(ok, F.col("url"))).alias("n_success_urls"),
    )


def coverage_gaps(jobs: DataFrame) -> DataFrame:
    """Per seed and month: announced pages, pages with a success row, missing.

    The announced count is that of the month's latest success seed row with
    a count (the larger count on equal times).  Pages are numbered from the
    URLs themselves, so the count check is a join on (seed, month, page).
    """
    ok = jobs.where(F.col("status") == frontier.SUCCESS)
    month = _job_month(ok)
    expected = (
        ok.where((F.col("url") == F.col("parent_url")) & F.col("page_count").isNotNull())
        .groupBy("parent_url", *month)
        .agg(F.max(F.struct("scraped_at", "page_count")).alias("m"))
        .select("parent_url", "job_year", "job_month", F.col("m.page_count").alias("expected_pages"))
    )
    done_urls = ok.select("url", *month).distinct()
    pages = expected.select(
        "parent_url",
        "job_year",
        "job_month",
        "expected_pages",
        F.explode(F.when(F.col("expected_pages") >= 1, F.sequence(F.lit(1), F.col("expected_pages")))).alias("n"),
    ).withColumn(
        "url", F.when(F.col("n") == 1, F.col("parent_url")).otherwise(page_url("parent_url", "n"))
    )
    found = pages.join(done_urls, ["url", "job_year", "job_month"], "left_semi")
    done_counts = found.groupBy("parent_url", "job_year", "job_month").agg(
        F.countDistinct("n").alias("pages_done")
    )
    out = expected.join(done_counts, ["parent_url", "job_year", "job_month"], "left")
    return out.select(
        "parent_url",
        "job_year",
        "job_month",
        F.col("expected_pages").cast("int"),
        F.coalesce("pages_done", F.lit(0)).cast("bigint").alias("pages_done"),
        (F.col("expected_pages") - F.coalesce("pages_done", F.lit(0))).cast("bigint").alias("missing_pages"),
    )


def retry_recoveries(jobs: DataFrame) -> DataFrame:
    """URLs that failed and later succeeded in the same month, with the delay."""
    month = _job_month(jobs)
    first_fail = (
        jobs.where(F.col("status") == frontier.FAILURE)
        .groupBy("url", *month)
        .agg(F.min("scraped_at").alias("first_failure"))
    )
    succ = jobs.where(F.col("status") == frontier.SUCCESS).select(
        "url", *_job_month(jobs), F.col("scraped_at").alias("ok_at")
    )
    later = first_fail.join(succ, ["url", "job_year", "job_month"]).where(
        F.col("ok_at") > F.col("first_failure")
    )
    rec = later.groupBy("url", "job_year", "job_month", "first_failure").agg(
        F.min("ok_at").alias("recovered_at")
    )
    # The difference of wall-clock times, whatever the session's time zone.
    waited = F.col("recovered_at") - F.col("first_failure")
    day, hour, minute, second = (F.extract(F.lit(p), waited) for p in ("DAY", "HOUR", "MINUTE", "SECOND"))
    micros = ((day.cast("bigint") * 24 + hour) * 60 + minute) * 60_000_000 + (second * 1_000_000).cast("bigint")
    delay = micros / F.lit(3_600_000_000.0)
    return rec.select("url", "job_year", "job_month", "first_failure", "recovered_at", delay.cast("double").alias("delay_hours"))


def capture_completeness(scanned: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per seed ``(slug, url)`` with a good capture: the listings its area
    announces against those on its captured pages.

    Listings move between result pages while a crawl runs, so some are seen
    twice and others never.  Only the chosen attempt of each page counts.
    """
    attempt = F.col("attempt").between(1, pages.MAX_ATTEMPTS)
    ids = F.transform("items", lambda item: item["id"])
    best = F.min(F.struct("attempt", "page_count", "min_count", ids.alias("ids")))
    chosen = pages.with_goodness(scanned).where(F.col("good") & attempt).groupBy("url").agg(best.alias("best"))
    # Read twice below, for the seeds and for their pages.
    chosen = materialize(chosen.select("url", "best.*"), "captured-pages")
    areas = seeds.join(chosen, "url").select(
        "slug",
        F.col("url").alias("seed"),
        F.col("min_count").alias("n_announced"),
        F.greatest("page_count", F.lit(1)).cast("long").alias("n_pages"),
    )
    number = page_number_of("url")
    captured = chosen.select(
        "url", number.alias("number"), "ids", F.regexp_replace("url", PAGE_SUFFIX + "[0-9]+$", "").alias("seed")
    )
    follow_on = (F.col("number") >= 2) & (F.col("url") == page_url("seed", "number"))
    announced = (F.col("url") == F.col("seed")) | (follow_on & (F.col("number") <= F.col("n_pages")))
    return (
        areas.join(captured, "seed")
        .where(announced)
        .select("slug", "n_announced", "n_pages", "url", F.explode_outer("ids").alias("id"))
        .groupBy("slug", "n_announced", "n_pages")
        .agg(
            F.count_distinct("url").alias("n_captured"),
            F.count("id").alias("n_articles"),
            F.count_distinct("id").alias("n_listings"),
        )
        .withColumn("share", F.col("n_listings") / F.nullif(F.col("n_announced"), F.lit(0)))
    )
