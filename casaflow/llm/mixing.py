"""Mix sources to target weights, by Pareto order sampling.

Every source gets a target number of words.  Documents of a source share it in
proportion to their preferences, all alike if there are none.  None gets more
copies than the limit; what it can't take goes to the source's others.  That
gives each document an expected number of copies.  The whole copies in that number are certain.  What is left is
an inclusion probability p, and documents compete for the source's remaining
words: each draws a fixed random number u from its id, and those with the
lowest odds ratio (u / (1 - u)) / (p / (1 - p)) get one more copy until the
words are taken up.

Whether a document gets it depends on its own row and on one row of figures
about its source.  So the corpus itself is neither sorted nor shuffled: the
cut-off of each source comes from sums over narrow bins of the rank, and only
the bin with the cut-off in it is ranked one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 4096
# Bins of preferences to each doubling.
PREFERENCE_BINS = 64
# Columns that the plan adds to documents; such columns of the input are replaced.
ADDED = [
    "source_size", "target", "per_preference", "most", "certain", "rank",
    "cut_bin", "cut_left", "cut_rank", "copies", "taken",
]


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plainness(text: Column) -> Column:
    """A preference from 0 to 1 for running text: words against the figures,
    symbols and punctuation between them."""
    marks = F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\s]+")), F.lit(0))
    return word_count(text) / F.greatest(word_count(text) + marks, F.lit(1))


def source_targets(
    sizes: DataFrame, share: float, most: float, weights: tuple[float, ...]
) -> DataFrame:
    """Targets of sources (``source``, ``source_size``), one row for each.

    The sources in code-point order, null last, weigh ``weights`` in turn.
    Together they get ``share`` times all words, each at most ``most`` times
    its own; what a full source can't take goes to the others by weight.
    That ends at one level of words per unit of weight: sources that fill up
    below the level get all they can, the others the level times their weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = F.col("source_size") * F.lit(float(most))
    sources = sizes.withColumns(
        {
            "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn),
            "limit": limit,
        }
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("limit").over(before), F.lit(0.0)
    )
    leveled = sources.withColumn("level", left / F.sum("weight").over(rest))
    open_level = F.when(F.col("level") < F.col("full_at"), F.col("level"))
    level = F.max(open_level).over(everything)
    return leveled.withColumn(
        "target", F.least("limit", F.coalesce(level * F.col("weight"), "limit"))
    ).select("source", "source_size", "target")


def preferred(preference: str | None) -> Column:
    """A document's preference; null, negative and non-finite ones count as 0."""
    if preference is None:
        return F.lit(1.0)
    value = F.col(preference).cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)


def copies_per_preference(
    sized: DataFrame, targets: DataFrame, most: float, preference: str | None
) -> DataFrame:
    """``targets`` with ``per_preference``: expected copies per unit of
    preference, at which the source's documents reach its target together.

    Documents with a high preference reach ``most`` copies first.  With the
    bins of preferences in descending order, the documents of the first bins
    are full, and the others share what is left: the first bin where that keeps
    everyone within ``most`` settles it.  If there is none, all are full.
    """
    value = preferred(preference)
    bins = (
        sized.where(value > 0)
        .groupBy("source", F.floor(F.log2(value) * PREFERENCE_BINS).alias("bin"))
        .agg(
            F.sum("size").alias("words"),
            F.sum(F.col("size") * value).alias("weighted"),
            F.max(value).alias("highest"),
        )
    )
    down = Window.partitionBy("source").orderBy(F.desc("bin"))
    above = F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weighted").over(down.rowsBetween(0, Window.unboundedFollowing))
    shares = joined(
        bins.withColumns({"above": F.coalesce(above, F.lit(0)), "rest": rest}), targets
    ).withColumn("share", (F.col("target") - F.col("above") * most) / F.nullif("rest", F.lit(0.0)))
    settled = (
        shares.where(F.col("share") * F.col("highest") <= most * (1 + 1e-9))
        .groupBy("source")
        .agg(F.max_by("share", "bin").alias("per_preference"))
    )
    return joined(targets, settled).withColumn(
        "per_preference", F.coalesce("per_preference", F.lit(float("inf")))
    )


def draw(preference: str | None) -> dict[str, Column]:
    """Certain copies and rank (0 to 1) of a document, from its ``id``,
    ``size`` and its source's ``source_size``, ``target`` and ``per_preference``."""
    value = preferred(preference)
    expected = F.when(value > 0, F.least(F.col("per_preference") * value, "most")).otherwise(0.0)
    hashed = F.xxhash64(F.lit(17), F.col("id").cast("string"), F.col("size"))
    u = (F.pmod(hashed, F.lit(1 << 50)) + 0.5) / float(1 << 50)
    p = F.least(F.greatest(expected - F.floor(expected), F.lit(1e-9)), F.lit(1 - 1e-9))
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
    mean = F.coalesce(mean - F.floor(mean), F.lit(0.5))
    mean = F.least(F.greatest(mean, F.lit(1e-9)), F.lit(1 - 1e-9))
    # Against the source's mean odds the ranks spread evenly from 0 to 1.
    odds = u / (1 - u) * (1 - p) / p * mean / (1 - mean)
    open_to_more = (value > 0) & (F.floor(expected) + 1 <= F.col("most"))
    return {
        "certain": F.floor(expected).cast("long"),
        "rank": F.when(open_to_more, odds / (1 + odds)),
    }


def source_plan(
    sized: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: tuple[float, ...] = (3, 1, 2),
    preference: str | None = None,
) -> DataFrame:
    """One row per source with its target and the rank up to which documents
    get one more copy.  ``sized`` has ``id``, ``source`` and ``size``, and may
    have a column with the documents' preferences.  A source whose documents
    can't take its target within ``most`` copies gets as much as they can."""
    sized = sized.drop(*[c for c in ADDED if c != preference])
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Stored before the joins: one small row for each source.
    targets = materialize(source_targets(sums, share, most, weights), "source-sizes")
    targets = copies_per_preference(sized, targets, most, preference)
    targets = targets.withColumn("most", F.lit(float(most)))
    # Stored, so that Spark knows how small it is: it then sends the figures to
    # the documents, instead of all documents of a source to one task.
    targets = materialize(targets, "source-targets")
    drawn = joined(sized, targets).withColumns(draw(preference))
    bins = (
        drawn.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
        .groupBy("source", "bin")
        .agg(
            F.sum("size").alias("words"),
            F.sum(F.col("size") * F.col("certain")).alias("certain_words"),
            F.first("target").alias("target"),
        )
    )
    # Documents without a rank (null bin) are full; they sort last.
    in_source = Window.partitionBy("source")
    to_bin = in_source.orderBy(F.col("bin").asc_nulls_last())
    left = F.first("target").over(in_source) - F.sum("certain_words").over(in_source)
    cut_bins = (
        bins.withColumns({"left": left, "reached": F.sum("words").over(to_bin)})
        .where("bin IS NOT NULL AND reached > left")
        .groupBy("source")
        .agg(
            F.min("bin").alias("cut_bin"),
            F.min_by(F.col("left") - F.col("reached") + F.col("words"), "bin").alias(
                "cut_left"
            ),
        )
    )
    targets = materialize(joined(targets, cut_bins), "source-cut-bins")
    close = (
        joined(sized, targets)
        .withColumns(draw(preference))
        .where(F.floor(F.col("rank") * RANK_BINS) == F.col("cut_bin"))
        .groupBy("source", "rank")
        .agg(F.sum("size").alias("words"), F.first("cut_left").alias("cut_left"))
    )
    middle = F.sum("words").over(in_source.orderBy("rank")) - F.col("words") / 2
    cuts = (
        close.withColumn("middle", middle)
        .where("middle <= cut_left")
        .groupBy("source")
        .agg(F.max("rank").alias("cut_rank"))
    )
    return joined(targets, cuts)


def joined(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's figures; null is a source like others."""
    renamed = sources.withColumnRenamed("source", "same_source")
    same = rows["source"].eqNullSafe(renamed["same_source"])
    return rows.join(renamed, same, "left").drop("same_source")


def copies(sized: DataFrame, plan: DataFrame, preference: str | None = None) -> DataFrame:
    """``sized`` with ``source_size``, ``target``, ``copies`` and ``taken``.

    ``taken`` is the number of words the mix has of the document, all copies
    counted.  Rows with equal id and size draw the same rank and so share
    their fate; sources without words have target 0.  Input columns with names
    that the plan adds are replaced.
    """
    one_more = F.coalesce(
        F.col("cut_bin").isNull() & F.col("rank").isNotNull()
        | (F.floor(F.col("rank") * RANK_BINS) < F.col("cut_bin"))
        | (F.col("rank") <= F.col("cut_rank")),
        F.lit(False),
    )
    number = F.col("certain") + one_more.cast("long")
    sized = sized.drop(*[c for c in ADDED if c != preference])
    return (
        joined(sized, plan)
        .withColumns(draw(preference))
        .withColumn("copies", number)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("per_preference", "most", "certain", "rank", "cut_bin", "cut_left", "cut_rank")
    )
