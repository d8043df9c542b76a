"""Rents that are out of line, rents that fell, and a rent index.

A misread price (cents read as euros, an old and a new price run together) is
ten or a hundred times too high.  Such sightings are told apart by wide fences
around the quartiles of their area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.functions import clean

# Fences lie this many quartile distances below and above the quartiles.
FENCE = 3


def with_fences(raw: DataFrame) -> DataFrame:
    """Raw rows with their cleaned price, their area's fences and ``outlier``.

    The quartiles are those of all cleaned prices stored under the slug, by
    linear interpolation; Spark keeps one counter per distinct price for them.
    """
    priced = raw.select(
        "id",
        "freguesia",
        "scraped_at",
        F.col("price").alias("price_text"),
        clean.price("price").alias("price"),
    )
    quartiles = (
        priced.where("price IS NOT NULL")
        .groupBy(F.col("freguesia").alias("area"))
        .agg(F.percentile("price", [0.25, 0.75]).alias("q"))
    )
    distance = F.lit(FENCE) * (F.col("q")[1] - F.col("q")[0])
    fences = quartiles.select(
        "area",
        (F.col("q")[0] - distance).cast("double").alias("low_fence"),
        (F.col("q")[1] + distance).cast("double").alias("high_fence"),
    )
    outlier = (F.col("price") < F.col("low_fence")) | (F.col("price") > F.col("high_fence"))
    return (
        priced.join(fences, priced["freguesia"].eqNullSafe(fences["area"]), "left")
        .drop("area")
        .withColumn("outlier", F.coalesce(outlier, F.lit(False)))
    )


def price_drops(raw: DataFrame) -> DataFrame:
    """Listings whose price fell between their last two sightings.

    Rows of one listing and time are one sighting, with the smallest price and
    area among them.  ``suspect`` marks drops with an outlier on either side.
    """
    sightings = with_fences(raw).groupBy("id", "scraped_at").agg(
        F.min("price").alias("price"),
        F.min("freguesia").alias("freguesia"),
        F.max("outlier").alias("outlier"),
    )
    newest_first = Window.partitionBy("id").orderBy(F.desc("scraped_at"))
    last_two = sightings.withColumn("nth", F.row_number().over(newest_first)).where("nth <= 2")
    sighting = F.struct("scraped_at", "price", "freguesia")
    pairs = last_two.groupBy("id").agg(
        F.max(F.when(F.col("nth") == 1, sighting)).alias("new"),
        F.max(F.when(F.col("nth") == 2, sighting)).alias("old"),
        F.max("outlier").alias("suspect"),
    )
    drop = F.col("old.price") - F.col("new.price")
    return pairs.where(drop > 0).select(
        F.col("new.freguesia").alias("freguesia"),
        "id",
        F.col("old.scraped_at").alias("prev_seen"),
        F.col("new.scraped_at").alias("last_seen"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
        drop.alias("drop_eur"),
        (100.0 * drop.cast("double") / F.col("old.price")).alias("drop_pct"),
        "suspect",
    )


def matched_index(raw: DataFrame) -> DataFrame:
    """Monthly rent index from listings priced in two months running.

    A month's change is the geometric mean of its matched listings' price
    ratios, so homes that come and go don't move the index.  Months without
    matches keep the level; the first month of the log is 100.
    """
    month = (F.year("scraped_at") * 12 + F.month("scraped_at") - 1).alias("month")
    prices = (
        with_fences(raw)
        .where("price > 0 AND NOT outlier")
        .groupBy("id", month)
        .agg(F.max_by("price", F.struct("scraped_at", -F.col("price"))).alias("price"))
    )
    by_month = Window.partitionBy("id").orderBy("month")
    before = F.lag(F.struct("month", "price")).over(by_month)
    changes = (
        prices.withColumn("before", before)
        .where(F.col("before.month") == F.col("month") - 1)
        .groupBy("month")
        .agg(
            F.count("*").alias("n_matched"),
            F.avg(F.log(F.col("price") / F.col("before.price"))).alias("log_change"),
        )
    )
    months = raw.select(month).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = months.select(F.explode(F.sequence("first", "last")).alias("month"))
    # One row per calendar month: small enough for one ordered pass.
    so_far = Window.orderBy("month")
    level = F.sum(F.coalesce("log_change", F.lit(0.0))).over(so_far)
    return months.join(changes, "month", "left").select(
        F.floor(F.col("month") / 12).cast("bigint").alias("index_year"),
        (F.col("month") % 12 + 1).cast("bigint").alias("index_month"),
        F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
        F.exp("log_change").alias("rent_change"),
        (100 * F.exp(level)).alias("rent_index"),
    )
