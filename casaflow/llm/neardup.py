"""Near-duplicate texts by DartMinHash signatures.

A text is a weighted set: its runs of five words, each weighing as often as
it occurs.  Picture each run as a strip as high as its weight.  Darts fall on
all strips alike, at places fixed by hashing, and every dart belongs to one
coordinate of the signature.  A coordinate's value is the earliest dart that
hit the text's strips.  Two texts agree in a coordinate with a probability
equal to their weighted Jaccard similarity, and throwing stops once every
coordinate is hit, so a long text costs little more than a look at each run.

Texts that agree in a whole band of coordinates are candidates.  They are
compared word by word, since an edit changes one word but breaks five runs: a
copy with scattered edits stays similar, while texts that merely quote the same
passage don't.

All members of a band's group are compared with one of them; members that this
leaves in different classes are then compared with each other: in small groups
pair by pair, in large ones block by block.  No link between classes is
skipped, and no group is turned into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.operators.components import connected_components
from casaflow.llm.slices import by_size, texts_of
from casaflow.llm.words import mixed, shingles, split
from casaflow.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
# Share of all runs that two similar texts have in common.
COMMON_RUNS = 0.25
# One pair in 6,000 shares no band if it has two thirds of its runs in common, one
# in 50 if it has 55 %.
BANDS, ROWS = 40, 4
# Groups up to this size are compared pair by pair, larger ones in blocks.
SMALL = 48
BLOCK = 256
COLUMNS = 4096


def weighted_shingles(
    texts: list[str], size: int = SHINGLE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, text, weight) for all texts, each shingle once per text."""
    shingle, doc = shingles(split(texts), size)
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    new = (np.diff(shingle, prepend=0) != 0) | (np.diff(doc, prepend=-1) != 0)
    first = np.flatnonzero(new)
    weight = np.diff(np.append(first, len(doc)))
    return shingle[first], doc[first], weight.astype(float)


def dart_signatures(
    element: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int, size: int
) -> np.ndarray:
    """Signatures (docs x size) of weighted sets; all zeros for an empty set.

    Each strip is cut into cells of height 1.  The darts of a cell come one
    after another, with exponential waiting times; a dart above the strip's
    top misses.
    """
    out = np.zeros((docs, size), np.uint64)
    height = np.ceil(weight).astype(np.int64)
    strip = np.repeat(np.arange(len(element)), height)
    level = np.arange(len(strip)) - np.repeat(np.cumsum(height) - height, height)
    cell = mixed(element[strip] ^ mixed(level.astype(np.uint64)))
    # Above a cell's own top only part of the last cell counts.
    room, cell_doc = (weight[strip] - level), doc[strip]
    total = np.bincount(doc, weight, docs)
    until = size * (np.log(size) + 3)
    open_docs = total > 0
    while open_docs.any():
        with np.errstate(divide="ignore"):
            latest = np.where(open_docs, until / total, 0)
        here = np.flatnonzero(open_docs[cell_doc])
        time = np.zeros(len(here))
        times, darts, places = [], [], []
        dart = cell[here]
        while len(here):
            dart = mixed(dart)
            time = time - np.log(((dart >> np.uint64(11)) + 0.5) / (1 << 53))
            early = time <= latest[cell_doc[here]]
            here, time, dart = here[early], time[early], dart[early]
            value = mixed(dart ^ np.uint64(0x5DEECE66D))
            spot = (value >> np.uint64(32)).astype(float) / (1 << 32)
            hit = spot < room[here]
            coordinate = (value & np.uint64(0xFFFFFFFF)) % np.uint64(size)
            times.append(time[hit])
            darts.append(value[hit])
            places.append((cell_doc[here] * size + coordinate.astype(np.int64))[hit])
        # Written latest first, so that the earliest dart stays.
        order = np.argsort(np.concatenate(times))[::-1]
        flat = np.zeros(docs * size, np.uint64)
        flat[np.concatenate(places)[order]] = np.concatenate(darts)[order]
        found = flat.reshape(docs, size)
        done = open_docs & (found != 0).all(1)
        out[done] = found[done]
        open_docs &= ~done
        until *= 2
    return out


def band_keys(texts: list[str]) -> list[np.ndarray]:
    """The band hashes of each text; none for a text without words."""
    element, doc, weight = weighted_shingles(texts)
    signature = dart_signatures(element, doc, weight, len(texts), BANDS * ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for row in range(ROWS):
        keys = mixed(keys ^ signature[:, row::ROWS])
    some = signature.any(1)
    return [k if s else k[:0] for k, s in zip(keys.view(np.int64), some, strict=True)]


def common_share(left: list[str], right: list[str], size: int) -> np.ndarray:
    """What each pair of texts has in common of all its runs of ``size`` words
    (their weighted Jaccard similarity)."""
    n = len(left)
    element, doc, weight = weighted_shingles([*left, *right], size)
    key = mixed(element ^ mixed(doc % n))
    order = np.argsort(key, kind="stable")
    key, weight_of, pair = key[order], weight[order], (doc % n)[order]
    same = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount(pair[same], np.minimum(weight_of[same], weight_of[same + 1]), n)
    total = np.bincount(doc % n, weight, n) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 0.0)


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Similarity of each pair of texts: the words they have in common, over
    all their words.  It is 0 unless they have a quarter of their runs of five
    in common, so the same words in another order don't make texts similar."""
    runs, words = (common_share(left, right, size) for size in (SHINGLE, 1))
    return np.where(runs >= COMMON_RUNS, words, 0.0)


def with_bands(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, bands) of (doc_id, text_key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text"):
                keys = pa.array(band_keys(texts_of(batch, "text")), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), keys],
                    ["doc_id", "text_key", "bands"],
                )

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, bands array<bigint>")


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, similarity) of pairs (a, b) of text keys."""
    left = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text_b"):
                found = similarities(texts_of(batch, "text_a"), texts_of(batch, "text_b"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(found)],
                    ["a", "b", "similarity"],
                )

    return (
        pairs.join(right, "b")
        .join(left, "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a bigint, b bigint, similarity double")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, kept.

    Documents whose texts are equal or linked, directly or through others,
    by a similarity of 0.8 or more (see ``similarities``) are one class; ``class_id`` is its smallest
    doc_id.  ``kept`` marks the rows with that id and, if the id is repeated,
    with its smallest text key (a hash of the text), so rows that are equal in
    both are kept or not together.  A null text is a class of its own, so is
    every text without words, apart from equal ones.
    """
    given = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)).alias("text_key"),
        F.col(text_col).alias("text"),
    )
    rows = materialize(with_bands(given), "bands")
    texts = rows.where("text_key IS NOT NULL").groupBy("text_key")
    texts = texts.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = texts.select("text_key", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(
        F.min("text_key").alias("leader"), F.count("*").alias("size")
    )
    groups = groups.where("size > 1").select("band", "leader", "size")
    members = materialize(members.join(groups, "band"), "band-members")
    pairs = members.where("text_key <> leader").select(
        F.col("leader").alias("a"), F.col("text_key").alias("b")
    )
    pairs = materialize(pairs.distinct(), "pairs")

    candidates = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b"))
    some = texts.select("text_key", "doc_id").join(candidates.distinct(), "text_key")
    some = some.select("text_key", F.col("doc_id").alias("first_id"))
    one_each = F.col("doc_id").eqNullSafe(F.col("first_id"))
    found = given.join(some, "text_key").where(one_each).select("text_key", "text")
    found = materialize(found.dropDuplicates(["text_key"]), "texts")

    first = materialize(compared(pairs, found), "compared")
    links = first.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    apart = materialize(left_apart(members, same_leader(links)), "apart")
    more = compared(open_pairs(apart.where(F.col("size") <= SMALL), first), found)
    links = links.union(more.where(F.col("similarity") >= SIMILARITY).select("a", "b"))
    links = links.union(links_in_blocks(apart.where(F.col("size") > SMALL), found))
    classes = connected_components(links)

    keyed = rows.select("doc_id", "text_key").join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    keyed = materialize(
        keyed.withColumn("component", F.coalesce("component", "text_key")), "keyed"
    )
    best = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    smallest = keyed.where("component IS NOT NULL").groupBy("component").agg(F.min(best).alias("best"))
    # Stored, so that the rows of a large class can be split over tasks.
    smallest = materialize(smallest, "smallest")
    alone = F.col("component").isNull()
    return keyed.join(smallest, "component", "left").select(
        "doc_id",
        "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("class_id"),
        (alone | best.eqNullSafe(F.col("best"))).alias("kept"),
    )


def same_leader(links: DataFrame) -> DataFrame:
    """(node, component): texts linked to a leader ``a``, or to a text linked to
    it, share a component.  Most classes are found whole by this; the others
    stay in parts that are compared further."""
    nearest = links.groupBy("b").agg(F.min("a").alias("a"))
    nearest = materialize(nearest, "nearest")
    further = nearest.select(F.col("b").alias("a"), F.col("a").alias("further"))
    return nearest.join(further, "a", "left").select(
        F.col("b").alias("node"), F.coalesce("further", "a").alias("component")
    )


def left_apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of band groups that still lie in several classes."""
    placed = members.join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left"
    ).withColumn("component", F.coalesce("component", "text_key"))
    placed = materialize(placed, "placed")
    several = placed.groupBy("band").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    return placed.join(several.where("several"), "band").select("band", "size", "text_key", "component")


def open_pairs(apart: DataFrame, compared: DataFrame) -> DataFrame:
    """Pairs within small groups that aren't connected or compared yet."""
    other = apart.select("band", F.col("text_key").alias("b"), F.col("component").alias("component_b"))
    return (
        apart.withColumnRenamed("text_key", "a")
        .join(other, "band")
        .where(F.col("component") < F.col("component_b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(compared, ["a", "b"], "left_anti")
    )


def common_shares(texts: list[str], size: int) -> np.ndarray:
    """``common_share`` of every two texts."""
    element, doc, weight = weighted_shingles(texts, size)
    # The n-th occurrence of a shingle is an element of its own.
    times = weight.astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    element = mixed(np.repeat(element, times) ^ mixed(nth))
    doc = np.repeat(doc, times)
    _, place, number = np.unique(element, return_inverse=True, return_counts=True)
    columns = np.cumsum(number > 1) - 1
    common = number[place] > 1
    row, column = doc[common], columns[place[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [at, at + COLUMNS])
        block = np.zeros((len(texts), COLUMNS), np.float32)
        block[row[low:high], column[low:high] - at] = 1
        shared += block @ block.T
    total = np.bincount(doc, minlength=len(texts))
    return shared / np.maximum(total[:, None] + total - shared, 1)


def block_links(group: pd.DataFrame) -> pd.DataFrame:
    """One link for every two classes in the group that have any."""
    texts, component = group["text"].tolist(), group["component"].to_numpy()
    near = common_shares(texts, SHINGLE) >= COMMON_RUNS
    near &= common_shares(texts, 1) >= SIMILARITY - 1e-6
    i, j = np.nonzero(near & (component[:, None] < component))
    _, first = np.unique(np.stack([component[i], component[j]]), axis=1, return_index=True)
    keys = group["text_key"].to_numpy()
    return pd.DataFrame({"a": keys[i[first]], "b": keys[j[first]]})


def links_in_blocks(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between classes in large groups.

    A group is cut into blocks, and every two blocks are compared in one task
    by matrix products; pairs of texts never become rows.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    spread = (
        apart.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .where("own <> other OR blocks = 1")
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    return (
        spread.select("band", "low", "high", "text_key", "component")
        .join(texts, "text_key")
        .groupBy("band", "low", "high")
        .applyInPandas(block_links, "a bigint, b bigint")
    )
