"""Licence notices in texts, by MinHash bands over overlapping windows.

Windows slide over each text in steps of an eighth of their length and over
each notice one by one, so some pair of them is aligned.  Their widths are
powers of two up to the notice's length.  Windows with a common band of MinHash
values are candidates; a pair with similarity 0.8 has one with a probability
above 0.999.  Exact containment decides: at least 0.8 of the notice's five-word
shingles must stand where the windows place it, and if it names a version, one
with the version's words.  Notices of fewer words must stand there as they are.

Notices resemble each other, and long ones contain short ones.  Of matches
that overlap, the one that explains most words is reported.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.llm.notices import NOTICES, full_texts, short_forms
from casaflow.llm.slices import by_size, texts_of
from casaflow.llm.words import mixed, shingles, split

SHINGLE = 5
CONTAINMENT = 0.8
BANDS, ROWS = 8, 2

# Widest window, in shingles; longer notices are found by any part this wide.
WIDEST = 64
# Notices up to this long must match in their version number.
VERSIONED_WORDS = 100


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values along the last axis."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[..., :-step], values[..., step:])
        done += step
    return values


def band_values(minima: np.ndarray) -> np.ndarray:
    """One key per band and window, from BANDS * ROWS minima per window."""
    rows = minima.astype(np.uint64).reshape(BANDS, ROWS, -1)
    key = np.arange(BANDS, dtype=np.uint64)[:, None]
    for row in range(ROWS):
        key = (key ^ rows[:, row]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def hashed(shingle: np.ndarray) -> np.ndarray:
    """BANDS * ROWS independent 32-bit hashes of every shingle."""
    factors = mixed(np.arange(BANDS * ROWS)) | np.uint64(1)
    return ((shingle * factors[:, None]) >> np.uint64(32)).astype(np.uint32)


@dataclass
class Match:
    """A notice in a text, with its first and last word."""

    text: int
    name: str
    first: int
    last: int
    share: float
    size: int

    def fit(self) -> float:
        """Words of the notice that are there, less those that are missing."""
        return (2 * self.share - 1) * self.size

    def same_place(self, other: Match) -> bool:
        """Whether they share more than half of the shorter one's words."""
        common = min(self.last, other.last) - max(self.first, other.first) + 1
        return 2 * common > min(self.last - self.first, other.last - other.first) + 1


class Notices:
    """Shingles of all notices and the band keys of their windows."""

    def __init__(self, notices: dict[str, list[str]]):
        pairs = sorted({(" ".join(t.split()), n) for n, texts in notices.items() for t in texts})
        words = split([text for text, _ in pairs])
        sizes = np.bincount(words.doc, minlength=len(pairs))
        # Short notices are looked up whole, by number of words.
        self.short: dict[int, dict[int, str]] = {}
        for size in range(1, SHINGLE):
            found, doc = shingles(words, size)
            of_size = np.flatnonzero(sizes[doc] == size)
            if len(of_size):
                self.short[size] = {int(found[i]): pairs[doc[i]][1] for i in of_size}
        long = [pair for pair, size in zip(pairs, sizes, strict=True) if size >= SHINGLE]
        self.names = [name for _, name in long]
        words = split([text for text, _ in long])
        found, doc = shingles(words, SHINGLE)
        self.widths = np.bincount(doc, minlength=len(long))
        edges = np.cumsum(self.widths)[:-1]
        self.shingles = [np.unique(part) for part in np.split(found, edges)]
        self.versions = [versioned(text) for text, _ in long]
        # By width of window: per band the sorted keys, and whose they are.
        self.keys: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        parts: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, part in enumerate(np.split(found, edges) if long else []):
            width = min(WIDEST, 1 << (len(part).bit_length() - 1))
            parts.setdefault(width, []).append((band_values(window_minima(hashed(part), width)), i))
        for width, some in parts.items():
            keys = np.concatenate([k for k, _ in some], 1)
            notice = np.concatenate([np.full(k.shape[1], i) for k, i in some])
            offset = np.concatenate([np.arange(k.shape[1]) for k, _ in some])
            orders = np.argsort(keys, 1, kind="stable")
            self.keys[width] = [(k[o], notice[o], offset[o]) for k, o in zip(keys, orders, strict=True)]

    def scan(self, texts: list[str]) -> list[Match]:
        """The best match of each place with any."""
        words = split(texts)
        found = []
        for size, names in self.short.items():
            shingle, doc = shingles(words, size)
            start = np.searchsorted(doc, np.arange(len(texts) + 1))
            for at in np.flatnonzero(np.isin(shingle, np.array([*names], np.uint64))):
                first = int(at - start[doc[at]])
                name = names[int(shingle[at])]
                found.append(Match(int(doc[at]), name, first, first + size - 1, 1.0, size))
        shingle, doc = shingles(words, SHINGLE)
        start = np.searchsorted(doc, np.arange(len(texts) + 1))
        minima, done = hashed(shingle), 1
        for width in sorted(self.keys):
            if width > len(shingle):
                break
            while done < width:
                minima = np.minimum(minima[:, :-done], minima[:, done:])
                done *= 2
            found += self.candidates(width, minima, shingle, doc, start)
        best: dict[int, list[Match]] = {}
        for match in sorted(found, key=lambda m: (-m.fit(), m.first, m.name)):
            others = best.setdefault(match.text, [])
            if not any(match.same_place(other) for other in others):
                others.append(match)
        return [m for text in sorted(best) for m in sorted(best[text], key=lambda m: m.first)]
    def candidates(
        self, width: int, minima: np.ndarray, shingle: np.ndarray, doc: np.ndarray, start: np.ndarray
    ) -> list[Match]:
        """Matches of the notices that have windows of this width."""
        step = max(1, width // 8)
        places = set()
        # Notices this short only match in one piece, which any band shows.
        bands = band_values(minima[:, ::step])[: BANDS if width > 4 else 1]
        for band, (keys, notice, offset) in zip(bands, self.keys[width], strict=False):
            low = np.searchsorted(keys, band)
            hits = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == band)
            for hit, a, b in zip(hits, low[hits], np.searchsorted(keys, band[hits], "right"), strict=True):
                at = hit * step
                begin = at - offset[a:b]
                grain = np.maximum(1, self.widths[notice[a:b]] // 16)
                # A window may begin in one text and end in the next.
                for text in {int(doc[at]), int(doc[at + width - 1])}:
                    near = (begin // grain * grain).tolist()
                    places.update(zip(notice[a:b].tolist(), [text] * (b - a), near))
        found = []
        for notice, text, begin in sorted(places):
            match = self.verified(notice, text, begin, shingle, start)
            if match and match not in found[-1:]:
                found.append(match)
        return found

    def verified(
        self, notice: int, text: int, begin: int, shingle: np.ndarray, start: np.ndarray
    ) -> Match | None:
        """The match of a notice that begins near a shingle, if it is one."""
        wanted, width = self.shingles[notice], int(self.widths[notice])
        margin = min(width // 2, 32 + width // 8)
        low = max(int(start[text]), begin - margin)
        high = min(int(start[text + 1]), begin + width + margin)
        if high <= low:
            return None
        inside = np.flatnonzero(np.isin(shingle[low:high], wanted))
        there = np.unique(shingle[low:high][inside])
        share = len(there) / len(wanted)
        version = self.versions[notice]
        if share < CONTAINMENT or (len(version) and not np.isin(version, there).any()):
            return None
        first, last = (low + inside[[0, -1]] - start[text]).tolist()
        size = width + SHINGLE - 1
        return Match(text, self.names[notice], first, last + SHINGLE - 1, share, size)


def versioned(notice: str) -> np.ndarray:
    """The shingles of a notice that hold its version number.  Long texts have
    none: they differ in more than that."""
    words = re.findall(r"[^\W_]+", notice)
    found = shingles(split([notice]), SHINGLE)[0]
    numbers = [any(c.isdigit() for c in word) for word in words]
    if len(words) > VERSIONED_WORDS or not any(numbers):
        return found[:0]
    first = numbers.index(True)
    last = first
    while last + 1 < len(words) and numbers[last + 1]:
        last += 1
    return found[max(0, last - SHINGLE + 1) : first + 1]


@functools.cache
def known_notices() -> Notices:
    """All notices that this package knows."""
    texts: dict[str, list[str]] = {}
    for some in (NOTICES, short_forms(), full_texts()):
        for name, forms in some.items():
            texts.setdefault(name, []).extend(forms)
    return Notices(texts)


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, list[str]] | None = None,
) -> DataFrame:
    """One row per notice found: doc_id, license, first_word, last_word,
    containment.  ``notices`` has the texts to look for by name, else all known
    ones are.

    Words count from 0, the last is included.  A text that is null, empty or
    has no notice gives no row; one with several gives several.
    """
    given = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    known = Notices(notices) if notices else known_notices()
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text"):
                found = shared.value.scan(texts_of(batch, "text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([m.text for m in found], pa.int64())),
                        pa.array([m.name for m in found], pa.string()),
                        pa.array([m.first for m in found], pa.int64()),
                        pa.array([m.last for m in found], pa.int64()),
                        pa.array([m.share for m in found], pa.float64()),
                    ],
                    ["doc_id", "license", "first_word", "last_word", "containment"],
                )

    return given.mapInArrow(
        run,
        "doc_id bigint, license string, first_word bigint, last_word bigint, containment double",
    )
