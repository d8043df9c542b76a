"""Near-duplicate vectors by E8 lattice hashing.

Each table projects the unit vectors on eight random directions and rounds
the result to the nearest point of the E8 lattice, the densest packing in
eight dimensions; vectors in one cell are candidates.  A close pair can still
lie on two sides of a cell wall, so every vector also looks into the
neighbouring cells that it is nearest to.  Candidates are then compared by
cosine in double precision: in small cells as joined pairs, in large ones
block by block, with matrix products, so that a dense group of vectors isn't
turned into all its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.operators.components import connected_components
from casaflow.llm.words import mixed
from casaflow.session import materialize

TABLES = 12
PROBES = 6
# Stretch before rounding: larger cells find more pairs, true and false.
SCALE = 1.0
# Cells with up to this many vectors are compared pair by pair, others in blocks.
SMALL = 48
BLOCK = 512


def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or all entries
    +-1/2 with an even number of minus signs."""
    found = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1.0, -1.0), repeat=2):
            found.append([a if k == i else b if k == j else 0.0 for k in range(8)])
    for signs in itertools.product((0.5, -0.5), repeat=8):
        if sum(s < 0 for s in signs) % 2 == 0:
            found.append([*signs])
    return np.array(found)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole entries and an even sum: if the rounded
    point's sum is odd, the entry rounded farthest goes the other way."""
    whole = np.rint(x)
    off = x - whole
    at = np.abs(off).argmax(1)
    rows = np.flatnonzero(whole.sum(1) % 2 != 0)
    turned = np.where(off[rows, at[rows]] >= 0, 1.0, -1.0)
    whole[rows, at[rows]] += turned
    return whole


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: E8 is the even-sum whole points and those
    shifted by 1/2 in every entry."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1)
    return np.where(nearer[:, None], a, b)


def cell_keys(points: np.ndarray, seed: int) -> np.ndarray:
    key = np.full(points.shape[:-1], seed, np.uint64)
    for k in range(8):
        key = mixed(key ^ (points[..., k] * 2).astype(np.int64).astype(np.uint64))
    return key.view(np.int64)


def cells(
    units: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE
) -> tuple[np.ndarray, np.ndarray]:
    """Own cells (n x tables) and probed neighbour cells (n x tables * probes)."""
    around = neighbours()
    own, near = [], []
    for table in range(tables):
        rng = np.random.default_rng([units.shape[1], table])
        x = units @ rng.normal(size=(units.shape[1], 8)) * scale
        point = nearest_points(x)
        # Vectors of different lengths never share a cell.
        seed = units.shape[1] * tables + table
        own.append(cell_keys(point, seed))
        nearest = np.argpartition(-(x - point) @ around.T, probes, axis=1)[:, :probes]
        near.append(cell_keys(point[:, None, :] + around[nearest], seed))
    return np.stack(own, 1), np.concatenate(near, 1)


def usable(vector: F.Column) -> F.Column:
    """Whether a vector has only finite components and one that isn't zero."""
    finite = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_cells(vectors: DataFrame) -> DataFrame:
    """Adds ``unit``, ``own`` and ``near`` to (key, label, copies, vector)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):  # vectors of one length at a time
                part = batch.filter(pa.array(sizes == size))
                x = part.column("vector").flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.sqrt((x * x).sum(1, keepdims=True))
                own, near = cells(x)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.select(["key", "label", "copies"]).columns,
                        *[pa.array([*v]) for v in (x, own, near)],
                    ],
                    ["key", "label", "copies", "unit", "own", "near"],
                )

    return vectors.mapInArrow(
        run,
        "key bigint, label string, copies bigint, unit array<double>, "
        "own array<bigint>, near array<bigint>",
    )


def cell_members(placed: DataFrame) -> DataFrame:
    """(label, cell, key, home, size) for every vector in its own and its
    probed cells, where somebody is at home and somebody else is there."""
    own = placed.select("label", "key", F.explode("own").alias("cell"), F.lit(True).alias("home"))
    near = placed.select("label", "key", F.explode("near"), F.lit(False))
    members = own.union(near)
    groups = members.groupBy("label", "cell").agg(
        F.count("*").alias("size"), F.max("home").alias("lived_in")
    )
    groups = groups.where("size > 1 AND lived_in").drop("lived_in")
    return members.join(groups, ["label", "cell"]).select("label", "cell", "key", "home", "size")


def joined_links(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) of vectors that meet in small cells only."""
    few = members.where(F.col("size") <= SMALL)
    at_home = few.where("home").select("label", "cell", F.col("key").alias("a"))
    there = few.select("label", "cell", F.col("key").alias("b"))
    pairs = at_home.join(there, ["label", "cell"]).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    names = ["unit", "large_own", "large"]
    left, right = (
        vectors.select(F.col("key").alias(x), *[F.col(n).alias(f"{n}_{x}") for n in names])
        for x in "ab"
    )
    products = F.zip_with("unit_a", "unit_b", lambda x, y: x * y)
    close = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) >= cosine
    elsewhere = F.arrays_overlap("large_own_a", "large_b") | F.arrays_overlap(
        "large_a", "large_own_b"
    )
    found = pairs.distinct().join(left, "a").join(right, "b")
    return found.where(~F.coalesce(elsewhere, F.lit(False)) & close).select("a", "b")


def met_before(own: pd.Series, all_cells: pd.Series) -> np.ndarray:
    """Whether two vectors share one of the given cells, one of them at home."""
    columns = np.unique(np.concatenate(own.to_list()))

    def marks(cells: pd.Series) -> np.ndarray:
        out = np.zeros((len(cells), len(columns) + 1), np.float32)
        flat = np.concatenate(cells.to_list())
        row = np.repeat(np.arange(len(cells)), cells.map(len))
        known = np.isin(flat, columns)
        out[row[known], np.searchsorted(columns, flat[known])] = 1
        return out

    shared = marks(own) @ marks(all_cells).T
    return (shared + shared.T) > 0


def block_links(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two blocks of a cell, or within one, summed up.

    ``others`` is the number of vectors, copies included, that a vector is
    linked with here, and ``least`` the smallest key it reaches.  A pair that
    also meets in a large cell with a smaller number is left to that one.
    """
    group = group.sort_values("key")
    unit = np.stack(group["unit"].to_list())
    home, block = group["home"].to_numpy(), group["block"].to_numpy()
    near = unit @ unit.T >= cosine
    near &= home[:, None] | home
    if group["low"].iat[0] != group["high"].iat[0]:
        near &= block[:, None] != block
    near &= ~met_before(group["before_own"], group["before"])
    np.fill_diagonal(near, False)
    least, known = np.arange(len(group)), None
    while known is None or (least != known).any():
        known = least
        least = np.minimum(known, np.where(near, known, len(group)).min(1))
    some = near.any(1)
    keys = group["key"].to_numpy()
    others = near.astype(float) @ group["copies"].to_numpy().astype(float)
    return pd.DataFrame(
        {"key": keys[some], "others": others[some].astype(np.int64), "least": keys[least[some]]}
    )


def links_in_blocks(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """(key, others, least) of vectors linked in large cells.

    A cell's vectors are cut into blocks, and every two blocks are one task.
    """
    earlier = {
        f"before{end}": F.filter(f"large{end}", lambda c: c < F.col("cell")) for end in ("", "_own")
    }
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = (
        members.where(F.col("size") > SMALL)
        .withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .join(vectors, "key")
        .withColumns(earlier)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("large", "large_own", "size", "other")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return block_links(group, cosine)

    return spread.groupBy("label", "cell", "low", "high").applyInPandas(
        run, "key bigint, others bigint, least bigint"
    )


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are compared if their labels are equal and not null.  ``n_links``
    counts the other vectors with that cosine or more; ``component_id`` is the
    smallest vec_id reachable by links.  Vectors that are null, zero or hold a
    null or non-finite component link with nothing, nor do vectors of
    different lengths.  Equal vectors are handled as one with a number of
    copies, so a large group of them costs nothing extra.
    """
    values = F.col(vector_col).cast("array<double>")
    label = F.col(label_col).cast("string")
    linkable = F.coalesce(label.isNotNull() & usable(values), F.lit(False))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.when(linkable, F.xxhash64(label, values)).alias("key"),
        label.alias("label"),
        values.alias("vector"),
    )
    distinct = rows.where("key IS NOT NULL").groupBy("key")
    distinct = distinct.agg(
        F.first("label").alias("label"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    ).select("key", "label", "copies", "vector")
    placed = materialize(with_cells(distinct), "cells")

    members = materialize(cell_members(placed), "cell-members")
    large = members.where(F.col("size") > SMALL).groupBy("key")
    large = large.agg(
        F.collect_list(F.when(F.col("home"), F.col("cell"))).alias("large_own"),
        F.collect_list("cell").alias("large"),
    )
    units = placed.select("key", "copies", "unit").join(large, "key", "left")
    units = materialize(units, "unit-vectors")
    links = materialize(joined_links(members, units, cosine), "vector-links")
    dense = materialize(links_in_blocks(members, units, cosine), "block-links")

    copies = placed.select(F.col("key").alias("b"), "copies")
    linked = links.union(links.select("b", "a")).join(copies, "b")
    linked = linked.select(F.col("a").alias("key"), F.col("copies").alias("others"))
    linked = linked.union(dense.select("key", "others"))
    linked = linked.groupBy("key").agg(F.sum("others").alias("others"))
    groups = connected_components(links.union(dense.select("key", "least")))
    groups = groups.withColumnRenamed("node", "key")
    figures = (
        placed.select("key", "copies")
        .join(linked, "key", "left")
        .join(groups, "key", "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "key").alias("component"),
        )
    )
    keyed = rows.select("vec_id", "key").join(figures, "key", "left")
    keyed = materialize(keyed, "keyed-vectors")
    smallest = keyed.where("component IS NOT NULL").groupBy("component")
    # Stored, so that the rows of a large group can be split over tasks.
    smallest = materialize(smallest.agg(F.min("vec_id").alias("smallest")), "smallest")
    return keyed.join(smallest, "component", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
        F.coalesce("smallest", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
