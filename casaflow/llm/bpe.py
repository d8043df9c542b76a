"""Byte-pair encoding of whole texts, and decoding.

The encoder doesn't replay merges.  It takes the longest vocabulary entry at
each position (one Aho-Corasick pass finds them all) and keeps it if it may
stand beside the entry before it; otherwise it tries the next shorter entry,
and steps back when none is left.  Two entries may stand side by side if no
merge would ever have joined across their border.  A sequence whose
neighbours all pass is exactly what merging in rank order gives, so the work
stays linear in the text.

Decoding looks up each id's text in one long string by an offset table.

The tokenizer file is the JSON of a word-end BPE model: NFC, white space
collapsed, lower case, a split pattern, bytes shown as printable characters,
``</w>`` closing each word.
"""

from __future__ import annotations

import functools
import json
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.slices import by_size, texts_of

WORD_END = "</w>"
# One character that stands for WORD_END while matching.
END = ""
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Encoded words kept per worker, in each of two stores: words seen once, and
# words seen again.  A store starts anew when it is full.
WORDS_KEPT = 400_000
LONGEST_KEPT = 60
PAIRS_KEPT = 1_000_000
# str.split() takes these separators for white space, the split pattern doesn't.
NOT_SPACE = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where the
    byte is a visible Latin-1 character, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Vocabulary:
    """Entries, merges and lookup tables of one tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        if data["normalizer"]["normalizers"] != NORMALIZERS or (
            model["end_of_word_suffix"] != WORD_END
        ):
            raise ValueError("not a lower-casing word-end BPE tokenizer")
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")"
        )
        self.bytes = byte_characters()

        shown = dict(model["vocab"]) | self.special
        self.text_of = [""] * (max(shown.values()) + 1)
        for token, i in shown.items():
            self.text_of[i] = token

        def matched(token: str) -> str:
            return token.removesuffix(WORD_END) + END * token.endswith(WORD_END)

        self.id_of = {matched(t): i for t, i in model["vocab"].items()}
        self.size = [0] * len(self.text_of)
        self.shorter: list[int | None] = [None] * len(self.text_of)
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right = self.id_of[matched(a)], self.id_of[matched(b)]
            self.rank[left, right] = rank
            self.halves.setdefault(self.id_of[matched(a + b)], (left, right))
        self.matches = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            # An entry's start is found from its last place and this size.
            self.matches.add_word(token, (i, len(token) - 1))
            self.size[i] = len(token)
            parts = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[i] = next((x for x in map(self.id_of.get, parts) if x is not None), None)
        self.matches.make_automaton()
        self.known: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of ``token`` while it is merged together,
        from the single character to the whole, each with the rank of the
        merge that takes it up (the whole: never)."""
        chain: list[tuple[int, float]] = [(token, float("inf"))]
        while (halves := self.halves.get(chain[-1][0])) is not None:
            chain.append((halves[side], self.rank[halves]))
        return chain[::-1]

    def fits(self, pair: int) -> bool:
        """Looks up a pair (left << 20 | right; left -1: none) for the first time."""
        if len(self.known) >= PAIRS_KEPT:
            self.known.clear()
        left, right = pair >> 20, pair & 0xFFFFF
        self.known[pair] = found = left < 0 or self.compatible(left, right)
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two across their border.

        Equal ranks merge from left to right: one inside ``left`` goes before
        a merge across the border, one inside ``right`` after it.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            across = self.rank.get((a[i][0], b[j][0]), float("inf"))
            if across < a[i][1] and across <= b[j][1] and across != float("inf"):
                return False
            if i == len(a) - 1 and j == len(b) - 1:
                return True
            if a[i][1] <= b[j][1]:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """The ids of one piece of the split pattern."""
        if word.isascii() and word.isprintable():  # these stand for themselves
            text = word + END
        else:
            text = "".join(map(self.bytes.__getitem__, word.encode())) + END
        if (token := self.id_of.get(text)) is not None:
            return [token]
        longest: list[int | None] = [None] * len(text)
        for last, (token, size) in self.matches.iter(text):
            longest[last - size] = token
        known, sizes, shorter = self.known, self.size, self.shorter
        out: list[int] = []
        no_border: set[int] = set()
        at, left, token = 0, -1, longest[0]
        while True:
            while token is not None:
                pair = left << 20 | token
                if (fit := known.get(pair)) is None:
                    fit = self.fits(pair)
                if fit and at + sizes[token] not in no_border:
                    break
                token = shorter[token]
            if token is None:
                no_border.add(at)
                token = out.pop()
                left = out[-1] if out else -1
                at -= sizes[token]
                token = shorter[token]
            else:
                out.append(token)
                at += sizes[token]
                if at == len(text):
                    return out
                left, token = token, longest[at]


class Encoder(dict):
    """Ids (as bytes of uint32) by blank-free piece of normalised text.

    Most distinct pieces of a corpus occur only once.  They stay in ``once``, so
    that they don't push out the common ones.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.vocabulary = v = Vocabulary(spec)
        self.once: dict[str, bytes] = {}
        texts = [(t + " ").encode() for t in v.text_of]
        self.ends = np.cumsum([len(t) for t in texts])
        self.lengths = np.array([len(t) for t in texts])
        self.letters = np.frombuffer(b"".join(texts), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        store: dict[str, bytes] = self
        if (found := self.once.get(piece)) is None:
            store, found = self.once, self.new_piece(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(store) >= WORDS_KEPT:
                store.clear()
            store[piece] = found
        return found

    def new_piece(self, piece: str) -> bytes:
        # Letters alone are one word, and one word isn't split any further.
        words = [piece] if piece.isalpha() else self.vocabulary.pattern.findall(piece)
        if len(words) != 1:
            return b"".join(map(self.__getitem__, words))
        found = self.vocabulary.encode_word(piece)
        return struct.pack(f"{len(found)}I", *found)

    def encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Lower case letter by letter: str.lower() treats a final sigma apart.
        text = text.replace("Σ", "σ").lower()
        if NOT_SPACE.search(text):
            pieces = regex.split(r"\s+", text)
        else:
            pieces = text.split()
        return b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens written in it count as such."""
        v = self.vocabulary
        if "<|" not in text and all(t.startswith("<|") for t in v.special):
            return self.encode_plain(text)
        return b"".join(
            np.uint32(v.special[part]).tobytes()
            if part in v.special
            else self.encode_plain(part)
            for part in v.special_pattern.split(text)
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of ``counts`` ids each, their tokens joined by blanks."""
        lengths = self.lengths[ids]
        lasts = np.cumsum(counts)[counts > 0] - 1
        starts = self.ends[ids] - lengths
        lengths[lasts] -= 1  # no blank after the last token
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        where += np.repeat((starts - ends + lengths).astype(np.int32), lengths)
        borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.StringArray.from_buffers(
            len(counts),
            pa.py_buffer(borders.astype(np.int32)),
            pa.py_buffer(self.letters[where]),
        )


@functools.lru_cache(2)
def encoder(spec: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    return Encoder(spec)


def tokenize(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (string).

    The ids are those the tokenizer gives for the whole text without added
    start and end tokens; ``decoded`` is what they decode to, special tokens
    included.  A null text counts as empty: no ids, empty decoded text.
    Columns of these two names in the input are replaced.  The tokenizer file
    is read here, once, and sent along with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("token_ids", "decoded")
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for whole in batches:
            for batch in by_size(whole, text_col):
                found = [enc.encode(t) for t in texts_of(batch, text_col)]
                counts = np.array([len(x) // 4 for x in found])
                ids = np.frombuffer(b"".join(found), np.uint32)
                borders = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(borders, ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, enc.decode(ids, counts)],
                    [*kept, "token_ids", "decoded"],
                )

    fields = docs.select("*", F.lit(None).cast("array<int>").alias("token_ids"))
    fields = fields.withColumn("decoded", F.lit(None).cast("string"))
    return docs.mapInArrow(run, fields.schema)
