"""Exact top-k search by inner product, column by column.

Vectors are scaled to whole numbers and stored dimension by dimension.  For a
block of queries the scores of all candidates grow by one group of dimensions
at a time.  What the remaining dimensions can still add is bounded by the
lengths of the two remainders (Cauchy-Schwarz), so candidates that can no
longer reach a query's k-th best score are dropped and the rest moved
together.  The result is exact.

Queries and candidates are cut into blocks, and each pair of blocks is one
group, so every group has a bounded size at any scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaflow.session import materialize

DIMENSIONS_AT_ONCE = 16
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
# Floating-point sums of whole numbers are exact below this.
EXACT = 2.0**53


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as columns, shorter ones filled up with zeros."""
    out = np.zeros((size, len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def best(
    queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, order: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query (a column) its best candidates and their scores.

    ``own`` is the candidate that is the query itself, or -1; ``order`` ranks
    candidates with equal scores.
    """
    size, n = candidates.shape
    edges = [*range(0, size, DIMENSIONS_AT_ONCE), size]

    def rest(x: np.ndarray, at: int) -> np.ndarray:
        return np.sqrt((x[at:] * x[at:]).sum(0))

    q_rest = [rest(queries, at) for at in edges]
    c_rest = [rest(candidates, at) for at in edges]
    out = []
    first = queries[: edges[1]].T @ candidates[: edges[1]]
    for q, score in enumerate(first):
        left = np.arange(n)
        if own[q] >= 0:
            left, score = np.delete(left, own[q]), np.delete(score, own[q])
        for a, b in zip(edges[1:], [*edges[2:], size], strict=True):
            if len(left) > k:
                # The k candidates ahead so far have at least this much in full.
                ahead = left[np.argpartition(-score, k - 1)[:k]]
                floor = (queries[:, q] @ candidates[:, ahead]).min()
                most = score + q_rest[edges.index(a)][q] * c_rest[edges.index(a)][left]
                stay = most + np.abs(most) * 1e-9 + 1 >= floor
                left, score = left[stay], score[stay]
            if a < b:
                score = score + queries[a:b, q] @ candidates[a:b, left]
        top = np.lexsort((order[left], -score))[:k]
        out.append((left[top], score[top]))
    return out


def whole(x: np.ndarray) -> np.ndarray:
    """Python integers, which don't overflow."""
    return np.array([[int(v) for v in row] for row in x], object)


def best_of(
    scores: np.ndarray, own: np.ndarray, order: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Like ``best``, from full scores; those beyond 64 bits stay at the limit."""
    out = []
    for q, row in enumerate(scores):
        left = np.delete(np.arange(len(row)), own[q]) if own[q] >= 0 else np.arange(len(row))
        top = sorted(left, key=lambda c: (-row[c], order[c]))[:k]
        kept = [min(max(row[c], -(2**63)), 2**63 - 1) for c in top]
        out.append((np.array(top, int), np.array(kept, np.int64)))
    return out


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one block of candidates for each query of a block."""
    names = ["query_row", "query_id", "row", "vec_id", "score"]
    if queries.empty or candidates.empty:
        return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
    size = max(1, queries["vector"].map(len).max(), candidates["vector"].map(len).max())
    left, right = matrix(queries["vector"], size), matrix(candidates["vector"], size)
    if np.abs(left).max() * np.abs(right).max() * size >= EXACT:
        scores = whole(left).T @ whole(right)
    else:
        scores = None
    rows, ids = candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
    place = pd.Series(np.arange(len(rows)), rows)
    own = place.reindex(queries["row"]).fillna(-1).to_numpy().astype(int)
    order = np.empty(len(rows), np.int64)
    order[np.lexsort((rows, ids))] = np.arange(len(rows))
    if scores is None:
        found = best(left, right, own, order, k)
    else:
        found = best_of(scores, own, order, k)
    count = [len(at) for at, _ in found]
    at = np.concatenate([a for a, _ in found]).astype(int)
    return pd.DataFrame(
        {
            "query_row": np.repeat(queries["row"].to_numpy(), count),
            "query_id": np.repeat(queries["vec_id"].to_numpy(), count),
            "row": rows[at],
            "vec_id": ids[at],
            "score": np.concatenate([s for _, s in found]).astype(np.int64),
        }
    )


def top_products(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id, score.

    Components become floor(scale * x).  Queries are the rows where
    ``is_query`` holds, candidates all rows but the query's own; a repeated
    row is a candidate for its twin.  Ties go to the smaller vec_id, null
    last.  Vectors that are null or hold a null or non-finite component take
    no part; a shorter vector counts as filled up with zeros.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    last = F.lit(2**63 - 1)
    rows = vectors.where(values.isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(id_col).cast("long"), last).alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(values, lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias(
            "vector"
        ),
    )
    rows = materialize(rows, "whole-vectors")
    queries = rows.where("is_query")
    parts = max(1, -(-rows.count() // CANDIDATE_BLOCK))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(number: int) -> F.Column:
        return F.pmod(F.xxhash64("row"), F.lit(number)).cast("int")

    def every(number: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    fields = ["row", "vec_id", "vector"]
    left = queries.select(block(blocks).alias("block"), every(parts).alias("part"), *fields)
    right = rows.select(every(blocks).alias("block"), block(parts).alias("part"), *fields)

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return search_block(some, others, k)

    found = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInPandas(
            run, "query_row bigint, query_id bigint, row bigint, vec_id bigint, score bigint"
        )
    )
    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("vec_id", last).alias("vec_id"), "score")
