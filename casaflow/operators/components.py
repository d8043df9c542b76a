"""Groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it reaches.

    ``links`` has the columns ``a`` and ``b``, in either order.  In turns,
    every node passes its smallest neighbour on to its larger neighbours and
    then to its smaller ones, until each group is a star around its smallest
    node; the number of turns grows with the logarithm of a group's width.
    Every turn is stored in the shared folder, so a lost executor costs no
    more than the turn at hand.  The smallest neighbours are stored before they
    are joined, so that the links of a node with very many can be split over tasks.
    """
    stars = materialize(larger_first(links), "links")
    while not only_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outward = both.where("b > a").join(materialize(least, "least"), "a")
        outward = outward.select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = materialize(outward.groupBy("a").agg(F.min("b").alias("least")), "least")
        inward = outward.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = materialize(larger_first(inward.union(least.select("a", "least"))), "links")
    leaders = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        leaders.distinct()
    )


def only_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none."""
    smaller = links.union(links.select("b", "b")).groupBy("a")
    several = smaller.agg((F.min("b") < F.max("b")).alias("several"))
    return several.where("several").agg(F.count("*")).first()[0] == 0


def larger_first(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
