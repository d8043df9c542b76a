"""The URL frontier and the resumable monthly ingest as DataFrame jobs.

A monthly run visits every area's first result page (its seed) and then the
follow-on pages the seed announces.  URLs with a success row in the job log
for the run's calendar month are done and skipped; a done seed reuses its
logged page count.  Here the crawl loop becomes joins:

    seeds - done            -> pending seeds
    resolved page counts    -> children 2..N - done -> pending children
    snapshots of pending    -> one scanner pass -> chosen attempt per URL
    chosen attempt          -> job-log row and listing rows per URL

Snapshots of done URLs are removed by an anti-join *before* the scanner
pass, so finished pages are never parsed again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions.urls import area_of, page_url, seed_url
from casaflow.functions.clean import wall_clock
from casaflow.session import materialize
from casaflow.operators import pages as pg

SUCCESS = "success"
FAILURE = "failure"


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First instant of ``as_of``'s calendar month and of the next month."""
    start = dt.datetime(as_of.year, as_of.month, 1)
    end = dt.datetime(as_of.year + as_of.month // 12, as_of.month % 12 + 1, 1)
    return start, end


def in_month(ts: str, as_of: dt.datetime) -> F.Column:
    """``ts`` lies in ``as_of``'s calendar month, as a range the scan can use."""
    start, end = month_bounds(as_of)
    return (F.col(ts) >= wall_clock(start)) & (F.col(ts) < wall_clock(end))


def seed_urls(area_map: DataFrame, base_url: str, municipality: str) -> DataFrame:
    """First result page of every distinct non-null slug: ``(slug, url)``.

    The slug is used as stored: no case folding, trimming or accent removal.
    """
    slugs = area_map.select("slug").where(F.col("slug").isNotNull()).distinct()
    return slugs.select("slug", seed_url("slug", base_url, municipality).alias("url"))


def done_set(jobs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """URLs with a success row in ``as_of``'s calendar month: ``(url, page_count)``.

    Any time in the month counts, also after ``as_of``.  The page count comes
    from the latest success row of the month, the larger count on equal
    times.  Failure rows never remove a URL.  The month filter is a range on
    the stored timestamp, so it reaches the Parquet scan and, on a log
    partitioned by month, prunes partitions.
    """
    ok = jobs.where((F.col("status") == SUCCESS) & in_month("scraped_at", as_of))
    latest = ok.groupBy("url").agg(F.max(F.struct("scraped_at", "page_count")).alias("m"))
    return latest.select("url", F.col("m.page_count").alias("page_count"))


def pending(urls: DataFrame, done: DataFrame) -> DataFrame:
    """Rows of ``urls`` whose ``url`` is not done (exact string match)."""
    return urls.join(done.select("url"), "url", "left_anti")


def child_urls(parents: DataFrame) -> DataFrame:
    """Pages 2..N of every parent ``(parent_url, page_count)``.

    NULL, 0 and 1 give no rows.  Output ``(parent_url, page_count,
    page_number, url)``.
    """
    n = F.col("page_count")
    numbers = F.when(n >= 2, F.sequence(F.lit(2), n))
    return parents.select(
        "parent_url", "page_count", F.explode(numbers).alias("page_number")
    ).withColumn("url", page_url("parent_url", "page_number"))


def resolve_page_counts(seeds: DataFrame, done: DataFrame, chosen: DataFrame) -> DataFrame:
    """Page count per seed for this run: ``(url, page_count, count_source)``.

    A done seed takes its logged count, even NULL ('logged'); otherwise the
    count of its chosen attempt, whatever the page holds ('fresh');
    otherwise NULL ('none').
    """
    logged = done.select("url", F.col("page_count").alias("logged_count"), F.lit(True).alias("is_done"))
    fresh = chosen.select("url", F.col("page_count").alias("fresh_count"), F.lit(True).alias("has_chosen"))
    joined = seeds.select("url").join(logged, "url", "left").join(fresh, "url", "left")
    return joined.select(
        "url",
        F.when(F.col("is_done"), F.col("logged_count"))
        .when(F.col("has_chosen"), F.col("fresh_count"))
        .cast("int")
        .alias("page_count"),
        F.when(F.col("is_done"), F.lit("logged"))
        .when(F.col("has_chosen"), F.lit("fresh"))
        .otherwise(F.lit("none"))
        .alias("count_source"),
    )


@dataclass
class IngestPlan:
    """Lazy results of one ingest run (nothing written)."""

    pending_parents: DataFrame
    resolved: DataFrame
    pending_children: DataFrame
    outcomes: DataFrame

    def job_rows(self) -> DataFrame:
        return job_rows(self.outcomes)

    def listings(self) -> DataFrame:
        return listing_rows(self.outcomes)


def url_outcomes(scanned: DataFrame, retries: int = pg.MAX_ATTEMPTS) -> DataFrame:
    """Per snapshotted URL: whether it has an attempt 1..retries, and the
    chosen attempt's page count, container flag and items."""
    good = pg.with_goodness(scanned)
    in_range = (F.col("attempt") >= 1) & (F.col("attempt") <= retries)
    return (
        good.where(in_range)
        .groupBy("url")
        .agg(
            F.min(
                F.when(F.col("good"), F.struct("attempt", "page_count", "has_container", "items"))
            ).alias("c")
        )
        .select(
            "url",
            F.col("c.attempt").alias("chosen_attempt"),
            F.col("c.page_count").alias("page_count"),
            F.col("c.items").alias("items"),
        )
    )


def plan_ingest(
    pages: DataFrame,
    area_map: DataFrame,
    jobs: DataFrame,
    as_of: dt.datetime,
    base_url: str,
    municipality: str,
    retries: int = pg.MAX_ATTEMPTS,
    seeds_only: bool = False,
    done: DataFrame | None = None,
) -> IngestPlan:
    """Everything one run would do, as DataFrames.

    The scanner pass over pending pages runs here, once, and its per-URL
    result is written to the shared folder; everything else stays lazy.

    ``seeds_only=True`` processes the pending seeds and no children, as a run
    that stops after its first round does.  ``done`` may pass a done set
    computed (and frozen) beforehand; otherwise it is derived from ``jobs``.
    """
    if done is None:
        # Used by three anti-joins; stored once (it is one row per done URL).
        done = materialize(done_set(jobs, as_of), "done-set")
    seeds = seed_urls(area_map, base_url, municipality)
    pending_parents = pending(seeds, done).select("url", F.col("slug").alias("freguesia"))

    # One scanner pass over the attempts that count, of URLs not yet done.
    todo = pending(
        pages.where((F.col("attempt") >= 1) & (F.col("attempt") <= retries)).select(
            "url", "attempt", "html"
        ),
        done,
    )
    # The per-URL result feeds both the seeds' page counts and the children's
    # outcomes; writing it once runs the Python pass exactly once.
    outcomes_all = materialize(url_outcomes(pg.scan_pages(todo), retries), "url-outcomes")

    resolved = resolve_page_counts(seeds, done, outcomes_all.where("chosen_attempt is not null"))
    children = child_urls(
        resolved.select(F.col("url").alias("parent_url"), "page_count")
    )
    pending_children = pending(children, done).select("parent_url", "url", "page_number")

    parent_rows = pending_parents.select(
        F.col("url").alias("parent_url"), "url", F.lit(True).alias("is_seed")
    )
    child_rows = pending_children.select("parent_url", "url", F.lit(False).alias("is_seed"))
    todo_urls = parent_rows if seeds_only else parent_rows.unionByName(child_rows)
    outcomes = todo_urls.join(outcomes_all, "url", "inner")
    return IngestPlan(pending_parents, resolved, pending_children, outcomes)


def job_rows(outcomes: DataFrame) -> DataFrame:
    """One job-log row per processed URL.

    ``success`` when the chosen attempt has a container holding at least one
    article and every article is complete, else ``failure``.  A seed logs
    its chosen page count even on failure; children log NULL.
    """
    status = F.when(
        F.col("chosen_attempt").isNotNull() & pg.items_complete("items"), F.lit(SUCCESS)
    ).otherwise(F.lit(FAILURE))
    return outcomes.select(
        "parent_url",
        "url",
        status.alias("status"),
        F.when(F.col("is_seed") & F.col("chosen_attempt").isNotNull(), F.col("page_count"))
        .cast("int")
        .alias("page_count"),
    )


def listing_rows(outcomes: DataFrame) -> DataFrame:
    """Listing rows of the URLs that succeed: every article of the container."""
    ok = outcomes.where(F.col("chosen_attempt").isNotNull() & pg.items_complete("items"))
    return ok.select("url", F.inline("items")).select(
        "id", "price", "title", "detail", "tags", area_of("url").alias("freguesia")
    )
