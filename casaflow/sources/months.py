"""The listing mart stored by collection month, refreshed month by month."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow import schemas
from casaflow.operators import staging
from casaflow.sources import logs

MONTH = ["listing_year", "listing_month"]


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart stored under ``path``; empty if nothing is stored yet."""
    names = [f.name for f in schemas.MART.fields]
    if not logs.exists(spark, schemas.MART, path):
        return spark.createDataFrame([], schemas.MART)
    return spark.read.schema(schemas.MART).parquet(path).select(names)


def refresh_mart(raw: DataFrame, area_map: DataFrame, path: str) -> DataFrame:
    """Bring the mart under ``path`` up to date with the raw log, and return one
    row per month: its mart rows, how many are new, and whether it was rewritten.

    The log only grows, so a month has changed if it has more mart rows than are
    stored.  Counting them reads two columns of the log and none of the mart's.
    Only changed months are cleaned again.  Each is written in full beside the
    mart and then takes its folder's place; the old folder is kept under
    ``...-old-...``.  If a run stops between two months, the next one goes on.
    """
    spark = raw.sparkSession
    mart = staging.build_mart(staging.clean_listings(raw), area_map)
    now = mart.groupBy(MONTH).agg(F.count("*").alias("n_rows"))
    stored = read_mart(spark, path).groupBy(MONTH).agg(F.count("*").alias("n_stored"))
    # One row per calendar month.
    months = [
        (*row[:3], row["n_rows"] - (row["n_stored"] or 0))
        for row in now.join(stored, MONTH, "left").collect()
    ]
    changed = [(year, month) for year, month, _, added in months if added]
    if changed:
        new = f"{path}-new-{uuid.uuid4().hex[:12]}"
        number = F.col("listing_year") * 12 + F.col("listing_month")
        rows = mart.where(number.isin([year * 12 + month for year, month in changed]))
        rows.hint("rebalance", *MONTH).write.partitionBy(MONTH).parquet(new)
        old = f"{path}-old-{uuid.uuid4().hex[:12]}"
        for year, month in changed:
            folder = os.path.join(f"listing_year={year}", f"listing_month={month}")
            logs.swap_in(spark, *(os.path.join(root, folder) for root in (new, path, old)))
    report = spark.createDataFrame(
        months, "listing_year long, listing_month long, n_rows long, n_added long"
    )
    return report.withColumn("rewritten", F.col("n_added") != 0)
