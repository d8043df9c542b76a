"""Language of texts, word by word, by a linear-chain conditional random field.

Every word gets a label, its language.  What speaks for a label: the word's
affixes (letter runs that touch its start or end), its inner letter n-grams
and, for words of the learned lexicon, the word itself.  Learned transitions
tie neighbouring words together, so a text that switches language falls into
spans.  Forward-backward gives each word's probabilities; a text's language
is the one with the largest share of its letters.

Probabilities compare the learned languages only: a text in another one gets
the least unlike of them.  Whether a text fits any is judged before that, by
the share of its letter n-grams that the training texts of its words'
languages have too.

Training takes a bounded sample of labelled texts.  Sequences are made by
splicing pieces of texts in different languages, which is what teaches the
transitions.  Prediction reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.slices import by_size, texts_of
from casaflow.llm.words import Words, split

UNKNOWN = "und"
NGRAM = 4
BUCKETS = 1 << 18
# Words that forward-backward takes in a row before it starts another block.
BLOCK = 256
# A text fits if its share of familiar n-grams is at least so much of what a
# training text has of the other training texts.
FIT = 0.85
# So many familiar letters are added to each text: a few odd words prove little.
BENEFIT = 20


@dataclass
class LanguageModel:
    """Labels in code-point order and the weights of the field."""

    labels: list[str]
    ngrams: np.ndarray  # BUCKETS x labels
    lexicon: np.ndarray  # sorted word hashes
    words: np.ndarray  # lexicon size x labels
    moves: np.ndarray  # labels x labels, from row to column
    seen: np.ndarray  # BUCKETS x labels: is the n-gram in the training texts?
    usual: float  # share of a training text's n-grams that others have

    def emissions(self, words: Words) -> np.ndarray:
        """Each word's score for each label."""
        return self.evidence(words)[0]

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's score for each label, and the share of its n-grams seen
        in training texts of the label; equal words are scored once."""
        hashes, first, every = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        once = Words(words.points, words.start[first], words.length[first], first, 0)
        word, bucket = ngram_features(once)
        out = np.zeros((len(first), len(self.labels)), np.float32)
        familiar = np.zeros_like(out)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        if len(starts):
            out[:] = np.add.reduceat(self.ngrams[bucket], starts)
            familiar[:] = np.add.reduceat(self.seen[bucket], starts, dtype=np.float32)
            familiar /= np.diff(np.append(starts, len(word)))[:, None]
        known, place = self.in_lexicon(hashes)
        out[known] += self.words[place]
        return out[every], familiar[every]

    def in_lexicon(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are in the lexicon, and where."""
        if not len(self.lexicon):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.searchsorted(self.lexicon, hashes)
        place[place == len(self.lexicon)] = 0
        known = np.flatnonzero(self.lexicon[place] == hashes)
        return known, place[known]


def ngram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of all letter n-grams, word by word; those at an edge
    include it."""
    padded = words.length + 2
    first = np.cumsum(padded) - padded
    word = np.repeat(np.arange(len(padded)), padded)
    place = np.arange(len(word)) - first[word]
    edge = (place == 0) | (place == padded[word] - 1)
    where = np.clip(words.start[word] + place - 1, 0, len(words.points) - 1)
    letters = np.where(edge, np.uint64(1), words.points[where])
    bucket = np.full((len(word), NGRAM), -1, np.int32)
    run = np.zeros(len(word), np.uint64)
    for n in range(min(NGRAM, len(word))):
        run = run[: len(word) - n] * np.uint64(0x1F3D5B79) + letters[n:]
        inside = place[: len(run)] + n < padded[word[: len(run)]]
        hashed = (run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
        bucket[: len(run), n] = np.where(inside, hashed.astype(np.int32), -1)
    used = bucket >= 0
    return np.repeat(word, used.sum(1)), bucket[used]


def familiarity(
    word: np.ndarray, bucket: np.ndarray, words: Words, truth: np.ndarray, labels: int
) -> tuple[np.ndarray, float]:
    """Which n-grams the texts of each label have, and the median share of a
    text's n-grams that another text of its label has."""
    doc, place = words.doc[word], bucket * labels + truth[word]
    pairs = np.unique(doc * (BUCKETS * labels) + place)
    texts = np.bincount(pairs % (BUCKETS * labels), minlength=BUCKETS * labels)
    shared = np.bincount(doc, texts[place] > 1, words.docs)
    total = np.bincount(doc, minlength=words.docs)
    usual = np.median(shared[total > 0] / total[total > 0])
    return (texts > 0).reshape(BUCKETS, labels), float(usual)


@dataclass
class Chain:
    """Forward and backward messages of every word, scaled word by word."""

    potential: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def labels(self) -> np.ndarray:
        """Each word's label probabilities."""
        both = self.forward * self.backward
        return both / both.sum(1, keepdims=True)

    def moves(self, at: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Expected count of each move between words ``at`` and the next ones."""
        after = self.potential[at + 1] * self.backward[at + 1]
        pair = self.forward[at][:, :, None] * np.exp(moves) * after[:, None, :]
        return (pair / pair.sum((1, 2), keepdims=True)).sum(0)


def unit(x: np.ndarray) -> np.ndarray:
    """Each vector or matrix in ``x``, scaled to sum 1."""
    flat = x.reshape(len(x), -1)
    return (flat / (flat @ np.ones((flat.shape[1], 1)))).reshape(x.shape)


def forward_backward(scores: np.ndarray, doc: np.ndarray, moves: np.ndarray) -> Chain:
    """Messages along each text's words; ``scores`` has all texts in order.

    Texts are cut into blocks that advance together, one word a step.  For
    texts of several blocks, the blocks' products of moves and potentials are
    formed first; they carry the messages from block to block, so the result
    is that of one pass along the whole text.
    """
    n, k = scores.shape
    potential = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64)
    potential = np.maximum(potential, 1e-20)
    forward, backward = np.empty_like(potential), np.empty_like(potential)
    step = np.exp(moves)
    text_start = np.flatnonzero(np.diff(doc, prepend=-1))
    words = np.diff(np.append(text_start, n))
    place = np.arange(n) - np.repeat(text_start, words)
    start = np.flatnonzero(place % BLOCK == 0)
    length = np.diff(np.append(start, n))
    opens, closes = place[start] == 0, np.append(place[start[1:]] == 0, True)

    # Messages that enter each block; those of a text's ends are known.
    enter, leave = np.ones((len(start), k)), np.ones((len(start), k))
    long = np.flatnonzero(~(opens & closes))
    if len(long):
        product = block_products(potential, start[long], length[long], step)
        first = np.flatnonzero(opens[long])
        blocks = np.diff(np.append(first, len(long)))
        for i in range(1, blocks.max()):
            texts = np.flatnonzero(blocks > i)
            b = first[texts] + i
            state = (enter[long[b - 1]][:, None, :] @ product[b - 1])[:, 0]
            enter[long[b]] = unit(state @ step)
            b = first[texts] + blocks[texts] - i
            state = (product[b] @ leave[long[b]][:, :, None])[:, :, 0]
            leave[long[b - 1]] = unit(state @ step.T)

    # Scaling every few words keeps the numbers in range.
    order, where, edges = by_step(start, length)
    potentials, messages = potential[where], np.empty_like(potential)
    state = enter[order]
    for t, (a, b) in enumerate(edges):
        state = (state[: b - a] @ step if t else state) * potentials[a:b]
        messages[a:b] = state = state if t % 4 else unit(state)
    forward[where] = messages
    state = np.ones((0, k))
    for t, (a, b) in reversed([*enumerate(edges)]):
        messages[a:b] = np.concatenate([state, leave[order[len(state) : b - a]]])
        state = (messages[a:b] * potentials[a:b]) @ step.T
        state = state if t % 4 else unit(state)
    backward[where] = messages
    return Chain(potential, forward, backward)


def by_step(
    start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Words of several blocks sorted by their place in the block.

    Returns the blocks, longest first; the words in the new order; and for
    each place the range of its words.  Each range begins with the blocks
    that go on longest, so the next place's blocks are its first ones.
    """
    order = np.argsort(-length, kind="stable")
    places = np.arange(length.max() if len(length) else 0)
    some = len(length) - np.searchsorted(length[order][::-1], places, "right")
    ends = np.cumsum(some)
    place = np.repeat(places, some)
    block = np.arange(len(place)) - np.repeat(ends - some, some)
    edges = list(zip((ends - some).tolist(), ends.tolist(), strict=True))
    return order, start[order][block] + place, edges


def block_products(
    potential: np.ndarray, start: np.ndarray, length: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """For each block, the matrix that takes a message through its words."""
    k = len(step)
    order, where, edges = by_step(start, length)
    potentials = potential[where]
    sorted_products = np.tile(np.eye(k), (len(start), 1, 1))
    for t, (a, b) in enumerate(edges):
        state = sorted_products[: b - a]
        if t:
            state = (state.reshape(-1, k) @ step).reshape(-1, k, k)
        state = state * potentials[a:b, None, :]
        sorted_products[: b - a] = state if t % 4 else unit(state)
    product = np.empty_like(sorted_products)
    product[order] = unit(sorted_products)
    return product


def fit(
    runs: list[str],
    languages: list[str],
    pieces: int = 3,
    lexicon_size: int = 20_000,
    steps: int = 30,
    seed: int = 7,
) -> LanguageModel:
    """Fit the field to labelled runs of words by gradient ascent.

    A training sequence is ``pieces`` runs in random order.  The lexicon holds
    the ``lexicon_size`` most frequent words that occur more than once.  A
    language whose runs have no word is not learned.
    """
    order = np.random.default_rng(seed).permutation(len(runs))
    words = split([runs[i] for i in order], digits=False)
    labels = sorted({languages[order[i]] for i in np.unique(words.doc)})
    k = len(labels)
    truth = np.searchsorted(labels, languages)[order][words.doc] if k else words.doc
    sequence = words.doc // pieces
    hashes, counts = np.unique(words.hashes(), return_counts=True)
    frequent = np.argsort(-counts, kind="stable")[:lexicon_size]
    lexicon = np.sort(hashes[frequent[counts[frequent] > 1]])
    sizes = ((BUCKETS, k), (len(lexicon), k), (k, k))
    weights = [np.zeros(size) for size in sizes]
    seen_ngrams = np.zeros(sizes[0], bool)
    model = LanguageModel(labels, weights[0], lexicon, weights[1], weights[2], seen_ngrams, 0.0)
    if not len(truth):
        return model
    word, bucket = ngram_features(words)
    model.seen, model.usual = familiarity(word, bucket, words, truth, k)
    known, place = model.in_lexicon(words.hashes())
    target = np.eye(k)[truth]
    inner = np.flatnonzero(np.diff(sequence) == 0)
    moved = target[inner].T @ target[inner + 1]
    seen = [np.full(size, 1e-8) for size in sizes]

    def summed(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(at, v, size)[:size] for v in values.T], 1)

    for _ in range(steps):
        chain = forward_backward(model.emissions(words), sequence, model.moves)
        rest = target - chain.labels()
        gradients = (
            summed(bucket, rest[word], BUCKETS),
            summed(place, rest[known], len(lexicon)),
            moved - chain.moves(inner, model.moves),
        )
        for w, g, s in zip(weights, gradients, seen, strict=True):
            g = g - 0.05 * w
            s += g * g
            w += 0.3 * g / np.sqrt(s)
    return model


def training_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    per_language: int = 500,
    words_each: int = 40,
) -> DataFrame:
    """(language, run): one run of words from each text of a sample.

    About ``per_language`` texts of each language, chosen by a hash of their
    id; from each, ``words_each`` words at a place that the hash gives too.
    """
    labelled = docs.select(
        F.col(language_col).alias("language"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(id_col).cast("string")).alias("chance"),
    ).where("language IS NOT NULL AND text IS NOT NULL")
    counts = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not counts:
        return labelled.select("language", F.col("text").alias("run"))
    share = F.create_map(
        *[F.lit(x) for c, n in sorted(counts.items()) for x in (c, min(1.0, per_language / n))]
    )
    sampled = labelled.where(F.pmod("chance", F.lit(1_000_003)) < share[F.col("language")] * 1_000_003)
    parts = F.split(F.trim("text"), r"\s+")
    place = F.pmod("chance", F.greatest(F.size("parts") - words_each + 1, F.lit(1))) + 1
    return sampled.select("language", "chance", parts.alias("parts")).select(
        "language",
        # A run without blanks can be a whole long text; its start is enough.
        F.left(
            F.array_join(F.slice("parts", place.cast("int"), words_each), " "),
            F.lit(words_each * 50),
        ).alias("run"),
    )


def learn(docs: DataFrame, **sample: object) -> LanguageModel:
    """A model from the labelled rows of ``docs`` (see ``training_runs``)."""
    rows = training_runs(docs, **sample).orderBy("language", "run").collect()
    return fit([r["run"] for r in rows], [r["language"] for r in rows])


def identify(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    language_col: str = "language",
    score_col: str = "language_score",
    fits_col: str = "language_fits",
) -> DataFrame:
    """``docs`` with the columns ``language_col``, ``score_col`` and ``fits_col``.

    The score is the share of the text's letters, by word probability, that
    the language has.  The text fits if enough of its n-grams are familiar
    (see ``FIT``).  A text that is null or has no letter gets ``und``, 0 and
    false, and so does every text if the model has learned no language.
    Columns of these names in the input are replaced.
    """
    small = [w.astype(np.float32) for w in (model.ngrams, model.words)]
    shared = docs.sparkSession.sparkContext.broadcast(
        replace(model, ngrams=small[0], words=small[1])
    )
    docs = docs.drop(language_col, score_col, fits_col)
    kept = docs.columns
    names = np.array([UNKNOWN, *model.labels], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for whole in batches:
            for batch in by_size(whole, text_col):
                words = split(texts_of(batch, text_col), digits=False)
                share = np.zeros((batch.num_rows, len(names)))
                familiar = np.zeros(batch.num_rows)
                if len(field.labels):
                    scores, seen = field.evidence(words)
                    chain = forward_backward(scores, words.doc, field.moves)
                    for k, p in enumerate(chain.labels().T, 1):
                        letters = p * words.length
                        share[:, k] = np.bincount(words.doc, letters, batch.num_rows)
                        familiar += np.bincount(words.doc, letters * seen[:, k - 1], batch.num_rows)
                letters = share.sum(1)
                least = FIT * field.usual * (letters + BENEFIT)
                fits = (letters > 0) & (familiar + BENEFIT >= least)
                share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
                best = share.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns,
                        pa.array(names[best], pa.string()),
                        pa.array(share.max(1)),
                        pa.array(fits),
                    ],
                    [*kept, language_col, score_col, fits_col],
                )

    fields = docs.select(
        "*",
        F.lit("").alias(language_col),
        F.lit(0.0).alias(score_col),
        F.lit(True).alias(fits_col),
    )
    return docs.mapInArrow(run, fields.schema)
