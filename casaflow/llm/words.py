"""Words of many texts at once, as arrays.

Texts are laid end to end as code points, so that splitting into words and
hashing words or runs of words are a few array operations for a whole batch.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PRIME = np.uint64(0x100000001B3)


@functools.cache
def character_table(digits: bool) -> np.ndarray:
    """By code point: is it part of a word?  Letters alone, or letters with
    the marks on them and digits."""
    kinds = "LMN" if digits else "L"
    return np.fromiter(
        (unicodedata.category(chr(i))[0] in kinds for i in range(sys.maxunicode + 1)),
        bool,
        sys.maxunicode + 1,
    )


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Lower-cased words of several texts, one after another."""

    points: np.ndarray  # all code points; 0 follows each text
    start: np.ndarray  # of each word in points
    length: np.ndarray
    doc: np.ndarray  # the text that each word is in
    docs: int

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        where = np.arange(self.length.sum()) + np.repeat(
            self.start - np.cumsum(self.length) + self.length, self.length
        )
        first = np.cumsum(self.length) - self.length
        place = np.arange(len(where)) - np.repeat(first, self.length)
        powers = np.cumprod(np.full(self.length.max(), PRIME))
        return mixed(np.add.reduceat(self.points[where] * powers[place], first))


def split(texts: Sequence[str], digits: bool = True) -> Words:
    """The words of ``texts``, lower-cased: runs of letters, marks and digits,
    or of letters alone."""
    joined = "\0".join([t.replace("\0", " ") for t in texts] + [""]).lower()
    raw = joined.encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(raw, np.uint32).astype(np.uint64)
    inside = character_table(digits)[points]
    step = np.diff(inside.view(np.int8), prepend=0, append=0)
    start = np.flatnonzero(step == 1)
    length = np.flatnonzero(step == -1) - start
    doc = np.searchsorted(np.flatnonzero(points == 0), start)
    return Words(points, start, length, doc, len(texts))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each is in.

    A text with fewer words than that has one run: all its words.
    """
    one, doc = words.hashes(), words.doc
    total = np.zeros(len(one), np.uint64)
    whole = np.zeros(len(one), bool)
    for i in range(min(size, len(one))):
        same = doc[i:] == doc[: len(doc) - i]
        total[: len(same)] += np.where(same, mixed(one[i:] + np.uint64(i)), 0)
        if i == size - 1:
            whole[: len(same)] = same
    first = np.diff(doc, prepend=-1) != 0
    counts = np.bincount(doc, minlength=words.docs)
    keep = whole | (first & (counts[doc] < size))
    return mixed(total[keep]), doc[keep]
