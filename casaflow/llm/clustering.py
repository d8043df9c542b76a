"""Centroid clustering in exact whole numbers, with a vantage-point tree.

In each round a vantage-point tree is built over the centroids and sent to the
tasks.  A tree node holds one centroid, the vantage point, and splits the
others into a near and a far half by their distance to it.  A vector descends
best first: of its open nodes it visits the one that can hold the nearest
centroid, and stops when no open node can hold one as near as the best so far.
The radius is inclusive, so nodes that could hold a tie are visited as well.

Components are scaled to whole numbers, so distances and means are exact and
don't depend on how the vectors are spread over tasks.  A task adds up its
vectors by cluster; only these sums travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.session import materialize

# Below this, squared distances of vectors with up to 2,000 components fit 64 bits.
SMALL = 2**25
# Larger components than this don't fit the sums.
LARGEST = 1e24
LONG_MAX = 2**63 - 1
VECTORS_AT_ONCE = 8192


@dataclass
class Tree:
    """A vantage-point tree over ``centroids``; node 0 is the root.

    ``child[n]`` are the near and far child of node n (-1: none), ``reach[n]``
    the smallest and largest distance from its vantage point to the centroids
    below each child.
    """

    centroids: np.ndarray
    vantage: np.ndarray
    child: np.ndarray
    reach: np.ndarray

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) for each row of ``x``; of equally near
        centroids the one with the smallest number."""
        rows = np.arange(len(x))
        least = np.full((len(x), len(self.vantage)), np.inf)  # of each open node
        least[:, 0] = 0
        best = np.zeros(len(x), np.int64)
        distance = np.full(len(x), -1, x.dtype)
        while len(rows):
            node = least[rows].argmin(1)
            bound = least[rows, node]
            known = distance[rows]
            radius = np.sqrt(np.maximum(known, 0).astype(float))
            # Rounding must not rule a tie out.
            go_on = (bound < np.inf) & ((known < 0) | (bound <= radius * (1 + 1e-9) + 1e-6))
            rows, node, bound = rows[go_on], node[go_on], bound[go_on]
            if not len(rows):
                break
            least[rows, node] = np.inf
            point = self.vantage[node]
            off = x[rows] - self.centroids[point]
            found = (off * off).sum(1)
            old = distance[rows]
            better = (old < 0) | (found < old) | ((found == old) & (point < best[rows]))
            best[rows[better]], distance[rows[better]] = point[better], found[better]
            away = np.sqrt(found.astype(float))
            for side in (0, 1):
                child = self.child[node, side]
                low, high = self.reach[node, side].T
                outside = np.maximum(low - away, away - high) - 1e-9 * away
                some = child >= 0
                least[rows[some], child[some]] = np.maximum(bound, outside)[some]
        return best, distance


def build_tree(centroids: np.ndarray) -> Tree:
    """A balanced tree: the far half starts at the median distance."""
    vantage, child, reach = [], [], []

    def add(points: np.ndarray) -> int:
        node = len(vantage)
        vantage.append(points[0])
        child.append([-1, -1])
        reach.append([[0.0, 0.0], [0.0, 0.0]])
        others = points[1:]
        off = centroids[others] - centroids[points[0]]
        away = np.sqrt((off * off).sum(1).astype(float))
        order = np.argsort(away, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            if len(part):
                reach[node][side] = [away[part].min(), away[part].max()]
                child[node][side] = add(others[part])
        return node

    add(np.arange(len(centroids)))
    return Tree(centroids, np.array(vantage), np.array(child), np.array(reach))


def whole(vectors: pa.Array, components: int) -> np.ndarray:
    """Rows of whole numbers; very large ones as Python integers."""
    x = vectors.flatten().to_numpy().reshape(-1, components)
    if len(x) and np.abs(x).max() >= SMALL:
        return np.array([[int(v) for v in row] for row in x], object)
    return x.astype(np.int64)


def assigned(batch: pa.RecordBatch, tree: Tree) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, vectors, clusters, distances) of a batch, some rows at a time."""
    for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
        rows = slice(at, min(at + VECTORS_AT_ONCE, batch.num_rows))
        part = batch.column("vector").slice(at, VECTORS_AT_ONCE)
        x = whole(part, tree.centroids.shape[1])
        if tree.centroids.dtype == object:
            x = x.astype(object)
        yield rows, x, *tree.nearest(x)


def cluster_sums(vectors: DataFrame, tree: Tree) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
    """Number of vectors of each cluster, and the sum of each of its components."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)
    k, components = tree.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(k, np.int64)
        sums = np.zeros((k, components), object)
        for batch in batches:
            for _, x, cluster, _ in assigned(batch, shared.value):
                for c in np.unique(cluster):
                    counts[c] += (cluster == c).sum()
                    sums[c] += x[cluster == c].sum(0).astype(object)
        used = np.flatnonzero(counts)
        total = [Decimal(int(v)) for v in sums[used].ravel()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(used, components).astype(np.int32)),
                pa.array(np.tile(np.arange(components, dtype=np.int32), len(used))),
                pa.array(np.repeat(counts[used], components)),
                pa.array(total, pa.decimal128(38, 0)),
            ],
            ["cluster", "component", "vectors", "total"],
        )

    parts = vectors.select("vector").mapInArrow(
        run, "cluster int, component int, vectors bigint, total decimal(38,0)"
    )
    # One row per cluster and component reaches the driver.
    rows = parts.groupBy("cluster", "component").agg(F.sum("vectors"), F.sum("total")).collect()
    return {r[0]: r[2] for r in rows}, {(r[0], r[1]): int(r[3]) for r in rows}


def moved(centroids: np.ndarray, counts: dict[int, int], sums: dict[tuple[int, int], int]) -> np.ndarray:
    """Centroids at the floor of their vectors' mean; empty ones stay."""
    rows = [
        [sums[c, j] // counts[c] for j in range(len(row))] if c in counts else [int(v) for v in row]
        for c, row in enumerate(centroids)
    ]
    return exact(rows)


def exact(rows: list[list[int]]) -> np.ndarray:
    large = any(abs(v) >= SMALL for row in rows for v in row)
    return np.array(rows, object if large else np.int64)


def whole_vectors(
    vectors: DataFrame, components: int, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    """(vec_id, vector) of the usable vectors, components as floor(scale * x)."""
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) * float(scale) < LARGEST))
    scaled = F.transform(values, lambda x: F.floor((x * float(scale)).cast("double")).cast("double"))
    large = F.transform(values, lambda x: x * float(scale))
    # floor() gives 64-bit numbers; beyond 2^53 doubles are whole anyway.
    fits = F.forall(values, lambda x: F.abs(x) * float(scale) < float(2**53))
    kept = vectors.where((F.size(values) == components) & usable)
    return kept.select(
        F.col(id_col).cast("long").alias("vec_id"), F.when(fits, scaled).otherwise(large).alias("vector")
    )


def first_centroids(rows: DataFrame, k: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; null ids come last."""
    digest: Column = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    return exact([[int(v) for v in r["vector"]] for r in first])


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    components: int = 64,
    scale: int = 1024,
    seed: str = "3:",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    Vectors take part if they have ``components`` components, none of them
    null or non-finite (or beyond 10^24 when scaled); others have no row.
    Repeated rows count as often as they occur, and ids may be null.  With
    fewer than ``k`` vectors each starts a cluster; an empty table gives an
    empty one.  ``distance`` is the squared distance to the final centroid,
    ``cluster_inertia`` its sum over the cluster, ``inertia`` over all; figures
    beyond 64 bits stay at the largest number.
    """
    rows = materialize(whole_vectors(vectors, components, scale, id_col, vector_col), "whole-vectors")
    centroids = first_centroids(rows, k, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(centroids, *cluster_sums(rows, build_tree(centroids)))
        tree = rows.sparkSession.sparkContext.broadcast(build_tree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in assigned(batch, tree.value):
                capped = np.minimum(distance, LONG_MAX).astype(np.int64)
                ids = batch.column("vec_id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(cluster.astype(np.int32)), pa.array(capped)],
                    ["vec_id", "cluster", "distance"],
                )

    found = rows.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")
    found = materialize(found, "clusters")

    def capped(total: Column) -> Column:
        return F.least(total, F.lit(LONG_MAX).cast("decimal(38,0)")).cast("long")

    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("sum_"))
    sums = sums.select(
        F.col("cluster"),
        capped(F.col("sum_")).alias("cluster_inertia"),
        capped(F.sum("sum_").over(Window.partitionBy())).alias("inertia"),
    )
    final = [(c, [str(v) for v in row]) for c, row in enumerate(centroids.tolist())]
    places = rows.sparkSession.createDataFrame(final, "cluster int, centroid array<string>")
    # At most k rows each.
    figures = F.broadcast(sums.join(places, "cluster"))
    return found.join(figures, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
