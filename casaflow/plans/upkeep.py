"""Jobs that keep the logs and models sound: the scheduled monthly run,
reconciliation, repair, quarantine of outliers and the strict rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casaflow.operators import frontier, rents, upkeep
from casaflow.plans import common, ingest
from casaflow.sources import logs as logstore


def scheduled_monthly_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2025, 2, 3, 6),
    base_url: str = common.PORTAL_BASE_URL,
    municipality: str = common.MUNICIPALITY,
    logs_dir: str | None = None,
) -> DataFrame:
    """One month's ingest into its own logs, with what was stored, failed or
    is still open per area.  Without ``logs_dir`` the logs start empty."""
    logs = logstore.LogTables.under(logs_dir or common.work_dir(spark, "scheduled"))
    area_map = common.area_map(spark, data_dir)
    pages = common.pages(spark, data_dir)
    ingest.run_ingest(spark, pages, area_map, logs, as_of, base_url, municipality)
    month = dt.date(as_of.year, as_of.month, 1)
    return upkeep.run_report(
        frontier.seed_urls(area_map, base_url, municipality),
        logstore.read_jobs(spark, logs, month),
        logstore.read_listings(spark, logs, month),
    )


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings stored without a job row, and successes without listings, per
    area and month."""
    return upkeep.reconciled(common.raw(spark, data_dir), common.jobs(spark, data_dir))


def raw_log_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw log, then replace it by one sighting per listing, area
    and month."""
    logs = logstore.LogTables.under(common.work_dir(spark, "repair"))
    logstore.init_tables(spark, logs)
    logstore.append_listings(common.raw(spark, data_dir), logs)
    logstore.replace_listings(upkeep.one_per_month(logstore.read_listings(spark, logs)), logs)
    return logstore.read_listings(spark, logs)


def rent_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings whose rent is far out of line for their area, quarantined."""
    rows = rents.with_fences(common.raw(spark, data_dir)).where("outlier").drop("outlier")
    return logstore.overwrite(rows, common.work_dir(spark, "quarantine-outliers"))


def strict_mart_rebuild(
    spark: SparkSession, data_dir: str, models: logstore.ModelTables | None = None
) -> DataFrame:
    """Rebuild staging and mart only if every value can be read; otherwise
    leave both as they are.  Returns the texts that block the rebuild."""
    models = models or logstore.ModelTables.under(common.work_dir(spark, "models"))
    raw = common.raw(spark, data_dir)
    blocking = logstore.overwrite(
        upkeep.unreadable_texts(raw), common.work_dir(spark, "unreadable-texts")
    )
    if blocking.isEmpty():
        ingest.rebuild_models(spark, raw, common.area_map(spark, data_dir), models)
    return blocking
