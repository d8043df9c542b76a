"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost, which
grows with the square of each document's length.  Pieces are placed from the
longest to the shortest, each into the open sequence that it fits best: of
those with room in every capacity, the one whose remaining room would be
smallest (its weighted norm), or the one whose room points most the way of the
piece's needs (the weighted dot product).

Pieces of one length need the same, so the plan is made on the number of
pieces of each length, and sequences filled alike are one row with a count.
Its size is bounded by the capacity, not by the corpus.  Each piece then finds
its place in the plan by its number among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.llm.bpe import encoder
from casaflow.llm.slices import by_size, texts_of
from casaflow.session import materialize

RULES = ("norm", "dot")


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  By default only its tokens are limited: the
    other two limits are those that no sequence of that length can exceed."""

    tokens: int = 4096
    documents: int | None = None
    cost: int | None = None

    def limits(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        cost = self.tokens**2 if self.cost is None else self.cost
        if min(self.tokens, documents, cost) < 1:
            raise ValueError("capacities must be at least 1")
        return np.array([self.tokens, documents, cost], np.int64)

    def longest(self) -> int:
        """The longest piece that a sequence can hold."""
        tokens, _, cost = self.limits()
        root = int(np.sqrt(float(cost)))
        while root * root > cost:
            root -= 1
        return int(min(tokens, root))


FULL = Capacity()


@dataclass
class Plan:
    """Places of pieces, sorted by length and number.

    Row i takes pieces ``first[i]``, ``first[i] + 1``, ... of its length,
    ``copies[i]`` side by side from ``offset[i]`` on in each sequence, starting
    with ``sequence[i]``.
    """

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces, each given by length and number."""
        order = np.lexsort((number, length))
        sorted_length, sorted_number = length[order], number[order]
        row = np.empty(len(length), np.int64)
        for size in np.unique(sorted_length):
            low, high = np.searchsorted(sorted_length, [size, size + 1])
            a, b = np.searchsorted(self.length, [size, size + 1])
            found = np.searchsorted(self.first[a:b], sorted_number[low:high], "right")
            row[order[low:high]] = a + found - 1
        turn = number - self.first[row]
        copies = self.copies[row]
        return self.sequence[row] + turn // copies, self.offset[row] + turn % copies * length


def best_fit(counts: dict[int, int], capacity: Capacity, rule: str = "norm") -> Plan:
    """Place ``counts[length]`` pieces of each length into sequences."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    limits = capacity.limits()
    lengths = sorted(counts, reverse=True)
    size = np.array(lengths, float)
    number = np.array([counts[x] for x in lengths], float)
    # A capacity weighs as much as the pieces need of it.
    demand = np.array([(size * number).sum(), number.sum(), (size**2 * number).sum()]) / limits
    weight = demand / max(demand.sum(), 1e-300)

    room = np.zeros((0, 3), np.int64)  # of each group of sequences filled alike
    many = np.zeros(0, np.int64)
    last = np.zeros(0, np.int64)  # what was put in last, as a row of ``steps``
    steps: list[tuple[int, int, int]] = []  # (length, copies, step before)
    closed: list[tuple[int, int]] = []  # (last, many) of full groups

    def put(rooms: np.ndarray, before: np.ndarray, copies: np.ndarray, length: int) -> tuple:
        need = np.array([length, 1, length * length])
        start = len(steps)
        steps.extend((length, int(c), int(b)) for c, b in zip(copies, before, strict=True))
        return rooms - need * copies[:, None], np.arange(start, len(steps))

    for length in lengths:
        left = counts[length]
        need = np.array([length, 1, length * length])
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity")
        fits = np.flatnonzero((room >= need).all(1))
        if rule == "norm":
            bad = ((((room[fits] - need) / limits) ** 2) * weight).sum(1)
        else:
            bad = -((room[fits] / limits) * (need / limits) * weight).sum(1)
        fits = fits[np.argsort(bad, kind="stable")]
        copies = (room[fits] // need).min(1)
        before = np.cumsum(many[fits] * copies) - many[fits] * copies
        used = before < left
        fits, copies, before = fits[used], copies[used], before[used]
        new_room, new_many, new_last = [], [], []

        def add(rooms: np.ndarray, before: np.ndarray, copies: np.ndarray, number: np.ndarray) -> None:
            rooms, at = put(rooms, before, copies, length)
            new_room.append(rooms)
            new_last.append(at)
            new_many.append(number)

        if len(fits):
            # All groups but the last take as much as they can.
            full = np.minimum(many[fits], (left - before) // copies)
            some = full > 0
            add(room[fits][some], last[fits][some], copies[some], full[some])
            taken = int((full * copies).sum())
            many[fits] -= full
            left -= taken
            at = fits[-1:]
            if left and many[at[0]]:
                add(room[at], last[at], np.array([left]), np.array([1]))
                many[at] -= 1
                left = 0
        each = int((limits // need).min())
        empty = [(each, left // each), (left % each, 1)]
        for copies_each, sequences in empty:
            if copies_each and sequences:
                none = np.array([-1])
                add(limits[None, :], none, np.array([copies_each]), np.array([sequences]))
        room = np.concatenate([room, *new_room])
        many = np.concatenate([many, *new_many])
        last = np.concatenate([last, *new_last])
        # Sequences without room for a single token or document are done.
        done = (room < 1).any(1)
        closed += zip(last[done & (many > 0)], many[done & (many > 0)], strict=True)
        stay = ~done & (many > 0)
        room, many, last = room[stay], many[stay], last[stay]
    return laid_out([*closed, *zip(last, many, strict=True)], steps)


def laid_out(groups: list[tuple[int, int]], steps: list[tuple[int, int, int]]) -> Plan:
    """The plan's rows: sequences numbered group by group, each group's pieces
    from its start on, the longest first."""
    rows, sequence = [], 0
    for last, many in groups:
        inside, step = [], int(last)
        while step >= 0:
            length, copies, step = steps[step]
            inside.append((length, copies))
        offset = 0
        for length, copies in reversed(inside):
            rows.append((length, copies, sequence, offset, int(many)))
            offset += length * copies
        sequence += int(many)
    rows.sort()
    length, copies, first_sequence, offset, many = np.array(rows, np.int64).reshape(-1, 5).T
    taken = np.cumsum(copies * many) - copies * many
    start = np.searchsorted(length, length)  # the first row of each length
    first = taken - taken[start] if len(rows) else taken
    return Plan(length, first, copies, first_sequence, offset, sequence)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    longest: int,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document.

    A document's tokens, ``end_id`` after them, are cut every ``longest``
    tokens.  ``ids`` are the piece's ids as little-endian unsigned 32-bit
    numbers.  A null text counts as empty and is one piece, the end token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * longest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for whole in batches:
            for batch in by_size(whole, "text"):
                found = [enc.encode(t) + end for t in texts_of(batch, "text")]
                cuts = [range(0, len(ids), step) for ids in found]
                pieces = [x[at : at + step] for x, at_all in zip(found, cuts, strict=True) for at in at_all]
                number = np.array([len(c) for c in cuts])
                turn = np.arange(len(pieces)) - np.repeat(np.cumsum(number) - number, number)
                length = np.array([len(p) // 4 for p in pieces], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), number))),
                        pa.array(turn.astype(np.int32)),
                        pa.array(turn * longest),
                        pa.array(length),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return given.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def numbered(pieces: DataFrame, counts: dict[int, int], order: list[Column]) -> DataFrame:
    """``pieces`` with ``number_``, from 0, among the pieces of their length.

    The pieces of a length are dealt by a hash of ``order`` into about as many
    parts as each part has rows, so a length that most pieces have is still
    numbered in many small tasks.
    """
    spark = pieces.sparkSession
    parts = [(size, int(np.ceil(np.sqrt(n)))) for size, n in counts.items()]
    # At most one row for each length up to the capacity.
    parts_of = spark.createDataFrame(parts, "length bigint, parts_ bigint")
    dealt = pieces.join(F.broadcast(parts_of), "length")
    dealt = dealt.withColumn("part_", F.pmod(F.xxhash64(*order), "parts_")).drop("parts_")
    sizes = dealt.groupBy("length", "part_").agg(F.count("*").alias("size_"))
    earlier = Window.partitionBy("length").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "length", "part_", F.coalesce(F.sum("size_").over(earlier), F.lit(0)).alias("start_")
    )
    turn = F.row_number().over(Window.partitionBy("length", "part_").orderBy(*order)) - 1
    ranked = dealt.withColumn("turn_", turn).join(starts, ["length", "part_"])
    return ranked.withColumn("number_", F.col("start_") + F.col("turn_")).drop("part_", "start_", "turn_")


def pack(pieces: DataFrame, capacity: Capacity = FULL, rule: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity.longest()`` in every row.
    It is read three times, so store it first.  Pieces stand side by side from
    offset 0 on.  Sequences are numbered from 0; rows that are equal in every
    column may trade places.  An empty table gives an empty one.
    """
    kept = pieces.columns
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity, rule))
    order = [F.col(c) for c in kept if c != "length"]
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id")).withColumn(
        "offset", F.lit(0).cast("long")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number_"))
            places = plan.value.place(length, number)
            columns = [*batch.select(kept).columns, *map(pa.array, places)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "sequence_id", "offset"])

    return numbered(pieces, counts, order).mapInArrow(run, schema.schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the tokens of each sequence, from packed pieces
    that still have their ``ids``.  A sequence is never longer than its
    capacity, so no group is large."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: Capacity = FULL,
    rule: str = "norm",
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Documents longer than a sequence are cut into full pieces and a rest, no
    others are cut.  Repeated rows are packed as often as they occur; null and
    empty texts take one token, the end token.  Other columns of ``docs`` are
    left out.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity.longest(), end_id, id_col, text_col)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(pieces, "pieces"), capacity, rule)
