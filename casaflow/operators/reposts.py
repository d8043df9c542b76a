"""Groups of listing ids that look like reposts of one property.

Two ids are linked when rows of both share an area and either the same
non-empty title, or the same price text and the same non-empty joined
detail text.  Groups are the connected components of those links.

Links are built as stars, never as all pairs: every id of a shared key is
linked to the key's smallest id, which is one aggregation per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.functions.clean import detail_text
from casaflow.operators.components import connected_components


def link_edges(raw: DataFrame) -> DataFrame:
    """Star edges ``(src, dst)``: every id to the smallest id of each key it shares."""
    by_title = raw.where(F.col("title").isNotNull() & (F.col("title") != "")).select(
        F.lit("t").alias("kind"), "freguesia", F.col("title").alias("k1"), F.lit("").alias("k2"), "id"
    )
    d = detail_text("detail")
    by_offer = raw.where(F.col("price").isNotNull() & d.isNotNull() & (d != "")).select(
        F.lit("p").alias("kind"), "freguesia", F.col("price").alias("k1"), d.alias("k2"), "id"
    )
    keyed = by_title.unionByName(by_offer).where(F.col("freguesia").isNotNull() & F.col("id").isNotNull())
    members = keyed.distinct()
    keys = ["kind", "freguesia", "k1", "k2"]
    hubs = members.groupBy(*keys).agg(F.min("id").alias("hub"))
    star = members.join(hubs, keys)
    return star.where(F.col("id") != F.col("hub")).select(
        F.col("id").alias("src"), F.col("hub").alias("dst")
    ).distinct()


def repost_groups(raw: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for every id linked to another id."""
    links = link_edges(raw).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size"
    )
