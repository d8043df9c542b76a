"""Ranked text search over a compressed grid of terms and documents.

Some thousand documents at a time form a grid: a row for each term, a column
for each document, and in a filled cell the term's impact on the document's
score.  The grid is stored as a K2-treap: a quadtree whose nodes keep the
largest impact below them, and whose shape takes four bits a node, since a
node's children are found by counting the bits before them.

A search follows the rows of all its terms down the tree together, always
from the range of documents that promises most: the sum of the terms' largest
impacts there.  A range that promises less than the k-th best score so far is
left out, so the result is exact.  A task keeps its best documents from one
grid to the next, which spares it ever more ranges.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.llm.slices import by_size
from casaflow.session import bound_batches, materialize

# ASCII letters, digits, and every character beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Text in one grid, in bytes.
GRID_TEXT = 4_000_000
# Grids in one file of the index; each takes some megabytes.
GRIDS_PER_FILE = 4
# Ranges that a search looks into at once.
RANGES_AT_ONCE = 64
# Terms of queries that are sent to the tasks at once.
TERMS_AT_ONCE = 200_000
ID_LAST = 2**63 - 1
# Set bits of each 4-bit child mask below each of its places.
BELOW = np.array(
    [[(mask & ((1 << q) - 1)).bit_count() for q in range(5)] for mask in range(16)], np.int8
)
INDEX = (
    "terms array<binary>, documents array<int>, ids array<bigint>, "
    "masks binary, impacts binary"
)


def spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2^24, a zero before each."""
    x = x.astype(np.int64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        x = (x | (x << shift)) & mask
    return x


@dataclass
class Treap:
    """The quadtree, its nodes level by level.

    Node 0 stands for every empty area and node 1 is the root.  ``mask`` has a
    bit for each quarter with anything in it, ``first`` the first of these
    quarters' nodes, ``top`` the largest impact.
    """

    depth: int
    mask: np.ndarray
    first: np.ndarray
    top: np.ndarray

    @staticmethod
    def load(rows: int, columns: int, masks: bytes, impacts: bytes) -> Treap:
        top = np.frombuffer(bytes(4) + impacts, "<i4")
        mask = np.frombuffer(b"\0" + masks + bytes(len(top) - len(masks) - 1), np.uint8)
        sizes = BELOW[mask, 4]
        first = np.cumsum(sizes, dtype=np.int32)
        first += 2 - sizes
        return Treap(depth(rows, columns), mask, first, top)


def depth(rows: int, columns: int) -> int:
    return max(1, int(max(rows, columns) - 1).bit_length())


def treap_of(rows: int, columns: int, row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> tuple[bytes, bytes]:
    """(masks, impacts) of a grid's filled cells."""
    place = spread(row) << 1 | spread(column)
    order = np.argsort(place)
    place, top = place[order], impact[order].astype("<i4")
    masks, tops = [], [top]
    for _ in range(depth(rows, columns) if len(place) else 0):
        start = np.flatnonzero(np.diff(place >> 2, prepend=-1))
        masks.append(np.bitwise_or.reduceat(1 << (place & 3), start).astype(np.uint8))
        top = np.maximum.reduceat(top, start)
        tops.append(top)
        place = place[start] >> 2
    return b"".join(m.tobytes() for m in masks[::-1]), b"".join(t.tobytes() for t in tops[::-1])


def term_count(text: Column) -> Column:
    """Terms of a text, repeats counted; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(TERM)), F.lit(0)).cast("long")


def impacts_of(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score per unit of its weight; ``length``
    is 100 for a document of average length, growing with it."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def grid_of(batch: pa.RecordBatch, documents: int, words: int) -> list[list]:
    """One row of the index, for the documents of a batch."""
    ids = pc.fill_null(batch.column("id"), ID_LAST).to_numpy()
    order = np.argsort(ids, kind="stable")
    texts = batch.column("text").cast(pa.binary()).take(pa.array(order)).to_pylist()
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows, times, sizes, lengths = [], [], [], []
    for text in texts:
        terms = (text or b"").translate(LETTERS).split()
        found = Counter(terms)
        rows += map(number.__getitem__, found)
        times += found.values()
        sizes.append(len(found))
        lengths.append(10 + 90 * len(terms) * documents // max(words, 1))
    row, tf = np.array(rows, np.int64), np.array(times, np.int64)
    column = np.repeat(np.arange(len(texts)), sizes)
    impact = impacts_of(tf, np.repeat(np.array(lengths, np.int64), sizes))
    # The commonest terms come first, so that rows side by side are alike.
    df = np.bincount(row, minlength=len(number))
    by_df = np.argsort(-df, kind="stable")
    place = np.empty(len(number), np.int64)
    place[by_df] = np.arange(len(number))
    terms = np.array([*number, b""], object)[:-1][by_df]
    masks, tops = treap_of(len(number), len(texts), place[row], column, impact)
    return [[[*terms]], [df[by_df]], [ids[order]], [masks], [tops]]


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The index over all ``docs``, a stored table, and the number of documents
    with at least one term.  Each row of the index is the grid of some thousand
    documents; ``docs`` is read twice, and never shuffled."""
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    terms = given.select(term_count(F.col("text")).alias("terms"))
    totals = terms.agg(F.count_if(F.col("terms") > 0), F.sum("terms")).first()
    documents, words = totals[0], totals[1] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text", GRID_TEXT):
                columns = grid_of(batch, documents, words)
                types = [pa.list_(pa.binary()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["terms", "documents", "ids", "masks", "impacts"],
                )

    bound_batches(docs.sparkSession)
    return materialize(given.mapInArrow(run, INDEX), "text-index", GRIDS_PER_FILE), documents


def search(
    treap: Treap,
    ids: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    best: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) of ``best`` and this grid's documents."""
    scores, found = best
    deep = treap.depth
    node = np.ones((1, len(row)), np.int32)  # of each range and term
    level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
    promise = np.array([treap.top[1] * weight.sum()])
    while len(promise):
        full = len(scores) >= k
        least, last = (scores[-1], found[-1]) if full else (1, ID_LAST)
        smallest = ids[np.minimum(column << (deep - level), len(ids) - 1)]
        stay = (promise > least) | ((promise == least) & (smallest <= last))
        if not stay.all():
            node, level, column, promise = node[stay], level[stay], column[stay], promise[stay]
        if not len(promise):
            break
        if len(promise) > RANGES_AT_ONCE:
            order = np.argpartition(-promise, RANGES_AT_ONCE)
            now, later = order[:RANGES_AT_ONCE], order[RANGES_AT_ONCE:]
        else:
            now, later = np.arange(len(promise)), np.arange(0)
        at_end = level[now] == deep
        if at_end.any():
            ends = now[at_end]
            scores = np.concatenate([scores, promise[ends]])
            found = np.concatenate([found, ids[column[ends]]])
            order = np.lexsort((found, -scores))[:k]
            scores, found = scores[order], found[order]
            now = now[~at_end]
        # Both halves of each range, each term's row in the quarter it lies in.
        above = node[now]
        masks, firsts = treap.mask[above], treap.first[above]
        down = (row >> (deep - 1 - level[now])[:, None] & 1) << 1
        halves = []
        for half in (0, 1):
            quarter = down | half
            child = firsts + BELOW[masks, quarter]
            child[(masks >> quarter & 1) == 0] = 0
            halves.append(child)
        children = np.concatenate(halves)
        hopes = treap.top[children] @ weight
        node = np.concatenate([node[later], children])
        level = np.concatenate([level[later], np.tile(level[now] + 1, 2)])
        column = np.concatenate([column[later], column[now] << 1, column[now] << 1 | 1])
        promise = np.concatenate([promise[later], hopes])
    return scores, found


@dataclass
class Queries:
    """Some queries: their terms, and of each query the terms' numbers and weights."""

    terms: pa.Array
    numbers: list[int]
    term: list[np.ndarray]
    weight: list[np.ndarray]


def best_documents(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, id, score): the best documents of each task for each query."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        best = [none] * len(asked.numbers)
        for batch in batches:
            for i in range(batch.num_rows):
                terms, ids, masks, impacts = (batch.column(c)[i] for c in ("terms", "ids", "masks", "impacts"))
                rows = pc.fill_null(pc.index_in(asked.terms, terms.values), -1).to_numpy()
                numbers = ids.values.to_numpy()
                treap = Treap.load(len(terms), len(numbers), masks.as_py(), impacts.as_py())
                for q, (term, weight) in enumerate(zip(asked.term, asked.weight, strict=True)):
                    row = rows[term]
                    some = row >= 0
                    if some.any():
                        best[q] = search(treap, numbers, row[some], weight[some], best[q], k)
        best.append(none)
        sizes = [len(scores) for scores, _ in best[:-1]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(asked.numbers, np.int64), sizes)),
                pa.array(np.concatenate([ids for _, ids in best])),
                pa.array(np.concatenate([scores for scores, _ in best])),
            ],
            ["query", "id", "score"],
        )

    columns = index.select("terms", "ids", "masks", "impacts")
    return columns.mapInArrow(run, "query bigint, id bigint, score bigint")


def weighted_terms(queries: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """(query, term, weight) of (query, text), each term once a query; terms of
    no document are left out."""
    lower = F.translate("text", UPPER, UPPER.lower())
    terms = F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)))
    asked = queries.select("query", F.explode(terms).alias("term"))
    asked = materialize(asked.withColumn("term", F.col("term").cast("binary")), "query-terms")
    held = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("held"))
    held = held.select(F.col("held.terms").alias("term"), F.col("held.documents").alias("df"))
    df = held.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    rarity = F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1))
    return asked.join(df, "term").select("query", "term", F.floor(1000 * rarity).alias("weight"))


def top_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A to Z are lower-cased.  Each of a query's terms counts once;
    a rare term weighs more, and a document scores by how often it holds the
    term, for its length.  Documents that score 0 are left out, so queries
    without a known term have no rows.  Equal scores go by doc_id, null last.
    Every row is a document or a query of its own, also if it is repeated.
    """
    index, documents = build_index(docs, id_col, text_col)
    named = queries.select(
        F.monotonically_increasing_id().alias("query"),
        F.col(query_id_col).alias("item_id"),
        F.col(query_text_col).alias("text"),
    )
    named = materialize(named, "queries")
    terms = weighted_terms(named, index, documents)
    total = materialize(terms.where("weight > 0"), "weighted-terms")
    # The queries go to the tasks in blocks of bounded size.
    blocks = max(1, -(-total.count() // TERMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = total.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        rows = part.orderBy("query", "term").toPandas()
        names = rows["term"].map(bytes)
        vocabulary = sorted(set(names))
        place = {t: i for i, t in enumerate(vocabulary)}
        groups = [*rows.assign(place=names.map(place)).groupby("query")]
        asked = Queries(
            pa.array(vocabulary, pa.binary()),
            [int(q) for q, _ in groups],
            [g["place"].to_numpy(np.int64) for _, g in groups],
            [g["weight"].to_numpy(np.int64) for _, g in groups],
        )
        some = best_documents(index, asked, k)
        found = some if found is None else found.union(some)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.join(named.select("query", "item_id"), "query").select(
        "item_id", "rank", F.nullif("id", F.lit(ID_LAST)).alias("doc_id"), "score"
    )
