"""Feature phrases that listings advertise together.

Frequent sets of phrases grow from one shared prefix tree per group of phrases,
which Spark ML builds in parallel; no pairs of phrases are listed beforehand.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.session import materialize

# A set counts if one in this many listings has all of its phrases.
ONE_IN = 500


def current_features(raw: DataFrame) -> DataFrame:
    """(id, features) of each listing with any: the distinct phrases of its
    latest sighting.  Rows of one listing and time are one sighting."""
    sightings = raw.groupBy("id", "scraped_at").agg(F.collect_set("detail").alias("details"))
    latest = sightings.groupBy("id").agg(F.max_by("details", "scraped_at").alias("details"))
    features = F.array_distinct(F.array_compact(F.flatten("details")))
    return latest.select("id", features.alias("features")).where(F.size("features") > 0)


def combinations(raw: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """(phrases, n_ids, lift) of every set of two or more phrases that at least
    one in ``one_in`` listings has.

    ``lift`` is how many times more listings have them all than if the phrases
    were spread independently.
    """
    listings = materialize(current_features(raw), "features")
    total = listings.count()
    if total == 0:
        return listings.select(
            F.col("features").alias("phrases"), F.lit(0).cast("long").alias("n_ids"), F.lit(0.0).alias("lift")
        )
    # A little below the limit, so that rounding loses no set; the exact test follows.
    growth = FPGrowth(itemsCol="features", minSupport=(1 - 1e-9) / one_in)
    sets = growth.fit(listings).freqItemsets.where(F.col("freq") * one_in >= total)
    sets = materialize(sets.select(F.array_sort("items").alias("phrases"), "freq"), "feature-sets")
    share = F.col("freq") / F.lit(total)
    single = sets.where(F.size("phrases") == 1).select(F.col("phrases")[0].alias("phrase"), share.alias("share"))
    several = sets.where(F.size("phrases") > 1)
    return (
        several.withColumn("phrase", F.explode("phrases"))
        .join(single, "phrase")
        .groupBy("phrases", "freq")
        .agg(F.product("share").alias("by_chance"))
        .select("phrases", F.col("freq").alias("n_ids"), (share / F.col("by_chance")).alias("lift"))
    )
