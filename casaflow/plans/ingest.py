"""The monthly ingest, the log tables and the model rebuilds as jobs.

A run reads captured pages, skips URLs already done this month, extracts the
listings of the pages it chose and appends them to the raw listing log, then
appends one job-log row per processed URL.  The done set is computed once
and frozen as a written table before anything is written, so the
appends of the run cannot change what the run decided.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import session
from casaflow.functions.clean import wall_clock
from casaflow.operators import frontier, report, staging
from casaflow.plans import common
from casaflow.sources import logs as logstore


@dataclass
class RunResult:
    """What one ingest run appended, read from its frozen state."""

    listings: DataFrame
    jobs: DataFrame
    plan: frontier.IngestPlan


def run_ingest(
    spark: SparkSession,
    pages: DataFrame,
    area_map: DataFrame,
    logs: logstore.LogTables,
    as_of: dt.datetime,
    base_url: str,
    municipality: str,
    seeds_only: bool = False,
) -> RunResult:
    """One resumable monthly ingest run over captured pages.

    Steps: create missing logs; read the done set once and store it;
    plan the run and store its per-URL outcomes; append the listings,
    then the job rows, both stamped with ``as_of``.  Re-running in the same
    month redoes only URLs without a success row.
    """
    logstore.init_tables(spark, logs)
    jobs = logstore.read_jobs(spark, logs, month=dt.date(as_of.year, as_of.month, 1))
    done = session.materialize(frontier.done_set(jobs, as_of), "done-set")
    plan = frontier.plan_ingest(
        pages, area_map, jobs, as_of, base_url, municipality, seeds_only=seeds_only, done=done
    )
    outcomes = session.materialize(plan.outcomes, "run-outcomes")
    stamp = wall_clock(as_of).alias("scraped_at")
    listings = frontier.listing_rows(outcomes).select("*", stamp)
    job_rows = frontier.job_rows(outcomes).select("*", stamp)
    logstore.append_listings(listings, logs)
    logstore.append_jobs(job_rows, logs)
    return RunResult(listings, job_rows, plan)


def _run(spark: SparkSession, data_dir: str, **kw) -> RunResult:
    logs = logstore.LogTables.under(common.work_dir(spark, "logs"), history=data_dir)
    return run_ingest(
        spark,
        common.pages(spark, data_dir),
        common.area_map(spark, data_dir),
        logs,
        common.RUN_AS_OF,
        common.PORTAL_BASE_URL,
        common.MUNICIPALITY,
        **kw,
    )


def _plan(spark: SparkSession, data_dir: str) -> frontier.IngestPlan:
    return frontier.plan_ingest(
        common.pages(spark, data_dir),
        common.area_map(spark, data_dir),
        common.jobs(spark, data_dir),
        common.RUN_AS_OF,
        common.PORTAL_BASE_URL,
        common.MUNICIPALITY,
    )


def seed_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """First result-page URL of every area in the area table."""
    return frontier.seed_urls(common.area_map(spark, data_dir), common.PORTAL_BASE_URL, common.MUNICIPALITY)


def done_set_this_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs with a success row in the run's calendar month, with their count."""
    return frontier.done_set(common.jobs(spark, data_dir), common.RUN_AS_OF)


def pending_parent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds without a success row this month."""
    seeds = frontier.seed_urls(common.area_map(spark, data_dir), common.PORTAL_BASE_URL, common.MUNICIPALITY)
    done = frontier.done_set(common.jobs(spark, data_dir), common.RUN_AS_OF)
    return frontier.pending(seeds, done).select("url", F.col("slug").alias("freguesia"))


def resolved_parent_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count per seed for this run: logged, fresh from its page, or none."""
    return _plan(spark, data_dir).resolved


def pending_child_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages 2..N of every seed without a success row this month."""
    return _plan(spark, data_dir).pending_children


def ingest_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingest and return the listing rows it appended to the raw log."""
    return _run(spark, data_dir).listings


def ingest_job_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingest and return the job-log rows it appended."""
    return _run(spark, data_dir).jobs


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of one run: pending seeds and children, new success
    and failure rows, new listings (planned, nothing written)."""
    plan = _plan(spark, data_dir)
    jobs = plan.job_rows()
    parts = [
        plan.pending_parents.select(F.lit("pending_parents").alias("metric")),
        plan.pending_children.select(F.lit("pending_children").alias("metric")),
        jobs.select(
            F.when(F.col("status") == frontier.SUCCESS, "new_success_rows")
            .otherwise("new_failure_rows")
            .alias("metric")
        ),
        plan.listings().select(F.lit("new_listings").alias("metric")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("metric").agg(F.count(F.lit(1)).alias("value"))
    metrics = spark.createDataFrame(
        [(m,) for m in ("pending_parents", "pending_children", "new_success_rows", "new_failure_rows", "new_listings")],
        "metric string",
    )
    return metrics.join(counted, "metric", "left").select(
        "metric", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run that stops after its seeds, then a restart in the same month.

    The restart redoes only URLs without a success row: the seeds that
    succeeded before the stop are skipped and their logged page counts drive
    the children.  Output per run (1 = stopped, 2 = restart): processed URLs,
    success and failure rows, listings appended, and how many URLs of the
    restart already had a success row from the first run (always 0).
    """
    logs = logstore.LogTables.under(common.work_dir(spark, "restart"), history=data_dir)
    args = (
        common.pages(spark, data_dir),
        common.area_map(spark, data_dir),
        logs,
        common.RUN_AS_OF,
        common.PORTAL_BASE_URL,
        common.MUNICIPALITY,
    )
    first = run_ingest(spark, *args, seeds_only=True)
    second = run_ingest(spark, *args)
    first_ok = first.jobs.where(F.col("status") == frontier.SUCCESS).select("url")
    redone = second.jobs.join(first_ok, "url", "left_semi")

    def tagged(df: DataFrame, run: int, kind: F.Column) -> DataFrame:
        return df.select(F.lit(run).alias("run"), kind.alias("kind"))

    status_kind = F.concat(F.lit("job_"), F.col("status"))
    rows = (
        tagged(first.jobs, 1, status_kind)
        .unionByName(tagged(first.listings, 1, F.lit("listing")))
        .unionByName(tagged(second.jobs, 2, status_kind))
        .unionByName(tagged(second.listings, 2, F.lit("listing")))
        .unionByName(tagged(redone, 2, F.lit("redone")))
    )

    def n(kind: str) -> F.Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    counts = rows.groupBy("run").agg(
        (n("job_success") + n("job_failure")).alias("urls"),
        n("job_success").alias("success_rows"),
        n("job_failure").alias("failure_rows"),
        n("listing").alias("listings"),
        n("redone").alias("redone_success_urls"),
    )
    runs = spark.createDataFrame([(1,), (2,)], "run int")
    return runs.join(counts, "run", "left").na.fill(0)


def log_tables_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the two logs if absent (here they exist) and report row counts."""
    logs = logstore.LogTables(
        common.tables.table_path(data_dir, "raw_listings"),
        common.tables.table_path(data_dir, "scrape_jobs"),
    )
    return init_and_count(spark, logs)


def init_and_count(spark: SparkSession, logs: logstore.LogTables) -> DataFrame:
    """``init_tables`` then the row count of each log."""
    logstore.init_tables(spark, logs)
    listings = logstore.read_listings(spark, logs).agg(F.count(F.lit(1)).alias("row_count"))
    jobs = logstore.read_jobs(spark, logs).agg(F.count(F.lit(1)).alias("row_count"))
    return listings.select(F.lit("raw_listings").alias("table_name"), "row_count").unionByName(
        jobs.select(F.lit("scrape_jobs").alias("table_name"), "row_count")
    )


def log_append_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the given listing and job rows twice to new, empty logs and
    read both back: row counts double, months are the stored partitions."""
    logs = logstore.LogTables.under(common.work_dir(spark, "roundtrip"))
    logstore.init_tables(spark, logs)
    raw = common.raw(spark, data_dir)
    jobs = common.jobs(spark, data_dir)
    for _ in range(2):
        logstore.append_listings(raw, logs)
        logstore.append_jobs(jobs, logs)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.trunc(F.to_date("scraped_at"), "month")).alias("n_months"),
        ).select(F.lit(name).alias("table_name"), "row_count", "n_months")

    return count(logstore.read_listings(spark, logs), "raw_listings").unionByName(
        count(logstore.read_jobs(spark, logs), "scrape_jobs")
    )


def rebuild_models(
    spark: SparkSession, raw: DataFrame, area_map: DataFrame, models: logstore.ModelTables
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the staging table from the whole raw log, then the mart from
    the new staging table.  Returns both read back."""
    stg = logstore.overwrite(staging.clean_listings(raw), models.staging_path)
    mart = logstore.overwrite(staging.build_mart(stg, area_map), models.mart_path)
    return stg, mart


def staging_rebuild(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rebuild the cleaned listing table from the whole raw log; ``strict``
    fails the job on an unreadable value instead of storing NULL."""
    models = logstore.ModelTables.under(common.work_dir(spark, "models"))
    return logstore.overwrite(common.staging_of(spark, data_dir, strict), models.staging_path)


def mart_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, then the listing mart, and return the mart."""
    models = logstore.ModelTables.under(common.work_dir(spark, "models"))
    return rebuild_models(spark, common.raw(spark, data_dir), common.area_map(spark, data_dir), models)[1]


def mart_export_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the whole mart to a Parquet folder for reporting and read it back."""
    target = common.work_dir(spark, "export")
    return logstore.export_mart(common.mart_of(spark, data_dir), target)


def unmapped_area_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the mart drops for an unknown slug, quarantined and summarised."""
    quarantine = common.work_dir(spark, "quarantine-unmapped")
    rows = logstore.overwrite(
        staging.unmapped_rows(common.raw(spark, data_dir), common.area_map(spark, data_dir)),
        quarantine,
    )
    return rows.groupBy("freguesia").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )


def unparseable_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose price, rooms or size cannot be read, quarantined."""
    quarantine = common.work_dir(spark, "quarantine-unparseable")
    return logstore.overwrite(staging.unparseable_rows(common.raw(spark, data_dir)), quarantine)


def monthly_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly cycle: ingest, append to the logs, rebuild staging and
    mart from the grown raw log, export the mart, report the area summary."""
    root = common.work_dir(spark, "monthly")
    logs = logstore.LogTables.under(root + "/logs", history=data_dir)
    return monthly_refresh(
        spark,
        common.pages(spark, data_dir),
        common.area_map(spark, data_dir),
        logs,
        logstore.ModelTables.under(root + "/models"),
        root + "/export",
        common.RUN_AS_OF,
        common.PORTAL_BASE_URL,
        common.MUNICIPALITY,
    )


def monthly_refresh(
    spark: SparkSession,
    pages: DataFrame,
    area_map: DataFrame,
    logs: logstore.LogTables,
    models: logstore.ModelTables,
    export_path: str,
    as_of: dt.datetime,
    base_url: str,
    municipality: str,
) -> DataFrame:
    """One full monthly cycle; returns the dashboard table over the new mart."""
    run_ingest(spark, pages, area_map, logs, as_of, base_url, municipality)
    _, mart = rebuild_models(spark, logstore.read_listings(spark, logs), area_map, models)
    exported = logstore.export_mart(mart, export_path)
    return report.area_summary_filtered(exported)


def run_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, gone and repriced listings per area: this run's extracted
    listings against last month's sightings."""
    from casaflow.operators import history

    start, _ = frontier.month_bounds(common.RUN_AS_OF)
    prev = dt.datetime(start.year - (start.month == 1), (start.month - 2) % 12 + 1, 1)
    run_rows = _plan(spark, data_dir).listings()
    last_month = common.raw(spark, data_dir).where(
        (F.col("scraped_at") >= wall_clock(prev)) & (F.col("scraped_at") < wall_clock(start))
    )
    return history.run_changes(run_rows, last_month)
