"""The most similar listings on offer, without comparing every pair.

Listings are grouped by area, rooms and size.  Of each size only the few best
can be among anyone's nearest, and only the few next sizes up and down matter.
So each size gets one short list of candidates, and a listing picks from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def comparables(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar priced listings of each current listing.

    ``current`` has one row per listing, as ``history.latest_state``.  Similar
    listings have the same area and rooms and the nearest size; among equals
    the one seen last comes first, then the smaller id.  Listings whose area,
    rooms or size is unknown neither get nor are comparables.
    """
    group = ["freguesia", "rooms"]
    known = current.where("freguesia IS NOT NULL AND rooms IS NOT NULL AND sqm IS NOT NULL")
    # One more than k, as a listing may be on its own list.
    best_first = Window.partitionBy(*group, "sqm").orderBy(F.desc("last_seen"), "id")
    best = known.where("price IS NOT NULL").withColumn("place", F.row_number().over(best_first))
    option = F.struct("sqm", "place", "last_seen", "id", "price")
    sizes = best.where(F.col("place") <= k + 1).groupBy(*group, "sqm")
    sizes = sizes.agg(F.collect_list(option).alias("options"))
    # From here to the last join, one row per area, rooms and size.
    by_size = Window.partitionBy(*group).orderBy("sqm")
    around = F.flatten(F.collect_list("options").over(by_size.rowsBetween(-k, k)))
    near = sizes.select(*group, "sqm", around.alias("near"))
    asked = known.select(*group, "sqm").distinct().join(near, [*group, "sqm"], "left")
    # A size that no priced listing has takes the list of the next smaller or larger one.
    below = F.last("near", ignorenulls=True).over(by_size)
    above = F.first("near", ignorenulls=True).over(by_size.rowsBetween(0, Window.unboundedFollowing))
    lists = asked.select(*group, "sqm", F.coalesce(below, above).alias("near"))

    others = F.filter("near", lambda o: o["id"] != F.col("id"))
    latest = F.lit("9999-01-01").cast("timestamp_ntz")
    ranked = F.transform(
        others,
        lambda o: F.struct(
            F.abs(o["sqm"] - F.col("sqm")).alias("gap"),
            (latest - o["last_seen"]).alias("age"),
            o["id"].alias("id"),
            o["price"].alias("price"),
        ),
    )
    nearest = F.slice(F.array_sort(ranked), 1, k)
    found = known.join(lists, [*group, "sqm"]).select("id", F.posexplode(nearest).alias("at", "other"))
    return found.select(
        "id",
        (F.col("at") + 1).alias("rank"),
        F.col("other.id").alias("comparable_id"),
        F.col("other.gap").alias("sqm_gap"),
        F.col("other.price").alias("comparable_price"),
    )
