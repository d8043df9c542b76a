"""Checks and repairs of the stored logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.functions import clean, urls
from casaflow.operators.frontier import SUCCESS

LISTINGS_PER_PAGE = 30


def reconciled(raw: DataFrame, jobs: DataFrame) -> DataFrame:
    """Listing rows against success rows per area slug and month.

    A success stands for one stored page of 1 to 30 listings.  More listings
    than that were stored without a job row (``unlogged_listings``); fewer than
    one a page means that listings are gone (``lost_listings``).
    """
    month = {
        "log_year": clean.listing_year("scraped_at"),
        "log_month": clean.listing_month("scraped_at"),
    }
    keys = ["slug", *month]
    listings = raw.withColumns(month | {"slug": F.col("freguesia")}).groupBy(*keys)
    success = F.col("status") == SUCCESS
    pages = jobs.withColumns(month | {"slug": urls.area_of("url")}).groupBy(*keys)
    none = F.lit(0).cast("bigint")
    counted = listings.agg(F.count("*").alias("listings")).select(
        *keys, "listings", none.alias("rows"), none.alias("urls")
    )
    counted = counted.union(
        pages.agg(
            none.alias("listings"),
            F.count(F.when(success, 1)).alias("rows"),
            F.countDistinct(F.when(success, F.col("url"))).alias("urls"),
        )
    )
    verdict = F.when(
        F.col("n_listing_rows") > LISTINGS_PER_PAGE * F.col("n_success_rows"), "unlogged_listings"
    ).when(F.col("n_listing_rows") < F.col("n_success_rows"), "lost_listings")
    return (
        counted.groupBy(*keys)
        .agg(
            F.sum("listings").alias("n_listing_rows"),
            F.sum("rows").alias("n_success_rows"),
            F.sum("urls").alias("n_success_urls"),
        )
        .withColumn("verdict", F.coalesce(verdict, F.lit("ok")))
    )


def nulls_last(value: Column) -> Column:
    return F.struct(value.isNull(), value)


def one_per_month(raw: DataFrame) -> DataFrame:
    """One whole raw row per listing, area and month: the latest.

    Rows of one time are ordered by price, title, detail and tags, nulls last,
    so the choice doesn't depend on how the rows are stored.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    order = F.struct(
        -(F.col("scraped_at") - epoch),
        nulls_last(F.col("price")),
        nulls_last(F.col("title")),
        *[nulls_last(F.transform(c, nulls_last)) for c in ("detail", "tags")],
    )
    groups = raw.groupBy("id", "freguesia", clean.month_start("scraped_at"))
    kept = groups.agg(F.min_by(F.struct(*raw.columns), order).alias("kept"))
    return kept.select("kept.*")


def unreadable_texts(raw: DataFrame) -> DataFrame:
    """Distinct texts that are there but can't be read as price, rooms or size,
    with their rows and listings."""
    detail = clean.detail_text("detail")

    def blocked(name: str, text: Column, value: Column) -> Column:
        found = F.struct(F.lit(name).alias("column_name"), text.alias("raw_text"))
        return F.when(text.isNotNull() & value.isNull(), found)

    found = F.array(
        blocked("price", F.col("price"), clean.price("price")),
        blocked("rooms", detail, clean.rooms(detail)),
        blocked("sqm", detail, clean.sqm(detail)),
    )
    rows = raw.select("id", F.explode(F.array_compact(found)).alias("found"))
    return rows.groupBy("found.column_name", "found.raw_text").agg(
        F.count("*").alias("n_rows"), F.countDistinct("id").alias("n_ids")
    )


def run_report(seeds: DataFrame, jobs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per seed: pages announced, stored, failed and still open, and listings.

    A URL counts as failed only if no run of the month stored it.
    """
    ok = F.col("status") == SUCCESS
    done = jobs.groupBy("parent_url", "url").agg(
        F.max(ok).alias("ok"),
        F.max_by("page_count", F.struct(ok, "scraped_at")).alias("page_count"),
    )
    done = done.groupBy(F.col("parent_url").alias("seed")).agg(
        F.max(F.when(F.col("url") == F.col("parent_url"), F.col("page_count"))).alias("page_count"),
        F.count(F.when(F.col("ok"), 1)).alias("n_success"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failure"),
    )
    stored = listings.groupBy(F.col("freguesia").alias("area")).agg(F.count("*").alias("n_listings"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_success", "n_failure", "n_listings")}
    return (
        seeds.join(done, seeds["url"] == done["seed"], "left")
        .join(stored, seeds["slug"] == stored["area"], "left")
        .withColumns(counts)
        .withColumn("n_urls", F.greatest(F.lit(1), F.coalesce("page_count", F.lit(1))).cast("bigint"))
        .withColumn("n_open", F.col("n_urls") - F.col("n_success") - F.col("n_failure"))
        .select("slug", "page_count", "n_urls", "n_success", "n_failure", "n_open", "n_listings")
    )
