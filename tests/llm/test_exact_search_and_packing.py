"""Packing, clustering and ranked search against plain Python, on rows made up
for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casaflow.llm import bpe, clustering, packing, ranking
from casaflow.llm.packing import Capacity
from casaflow.llm.queries import tokenizer_path, vector_clusters

DOCS = "doc_id bigint, text string"


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "cat", "Sat", "étage", "x9", "on"]) for _ in range(n))


@pytest.mark.parametrize("rule", packing.RULES)
@pytest.mark.parametrize("limits", [Capacity(64), Capacity(64, documents=3), Capacity(64, cost=900)])
def test_every_piece_gets_a_place_within_the_limits(rule, limits):
    rng = random.Random(1)
    counts = Counter(rng.choice([1, 2, 7, rng.randint(1, limits.longest())]) for _ in range(3000))
    plan = packing.best_fit(dict(counts), limits, rule)
    inside: dict[int, list[tuple[int, int]]] = {}
    for length, number in counts.items():
        sizes = np.full(number, length)
        for sequence, offset in zip(*plan.place(sizes, np.arange(number)), strict=True):
            inside.setdefault(int(sequence), []).append((int(offset), length))
    assert sorted(inside) == list(range(plan.sequences))
    tokens, documents, cost = limits.limits()
    for pieces in inside.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= tokens and len(pieces) <= documents
        assert sum(length**2 for _, length in pieces) <= cost
    if limits == Capacity(64):
        total = sum(length * n for length, n in counts.items())
        assert plan.sequences <= total / 64 * 1.02 + 1


def test_packed_documents_keep_their_tokens(spark):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(tokenizer_path())
    rng = random.Random(2)
    rows = [(i, text(rng, rng.choice([3, 40, 200]))) for i in range(60)]
    rows += [rows[0], (70, None), (71, ""), (None, "the cat"), (72, text(rng, 3000))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("length", F.lit("given"))
    found = packing.pack_documents(docs, tokenizer_path(), Capacity(128)).collect()

    expected = Counter()
    for doc_id, t in rows:
        ids = [*known.encode(t or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = np.array(ids[start : start + 128], "<u4")
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    total = sum(r["length"] for r in found)
    assert len({r["sequence_id"] for r in found}) <= total / 128 * 1.05 + 1


def test_sequences_join_their_pieces(spark):
    rows = [(i, [i] * n) for i, n in enumerate([5, 3, 3, 2, 1, 1, 8])]
    pieces = [(i, len(ids), np.array(ids, "<u4").tobytes()) for i, ids in rows]
    df = spark.createDataFrame(pieces, "doc_id bigint, length bigint, ids binary")
    packed = packing.pack(df, Capacity(8))
    found = [np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()]
    assert sorted(map(len, found)) == [7, 8, 8]
    assert Counter(np.concatenate(found).tolist()) == Counter(i for i, ids in rows for _ in ids)


def clusters_by_hand(ids, x, k, rounds):
    first = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i]))
    centers = [x[i] for i in first[:k]]
    for last in [False] * rounds + [True]:
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centers] for v in x]
        cluster = [d.index(min(d)) for d in distances]
        if last:
            return cluster, [min(d) for d in distances], centers
        for c in set(cluster):
            own = [v for v, at in zip(x, cluster, strict=True) if at == c]
            centers[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]


@pytest.mark.parametrize("huge", [False, True])
def test_clusters_equal_plain_rounds(spark, huge):
    rng = np.random.default_rng(3)
    # Coarse values make many equal distances.
    vectors = (rng.integers(-3, 4, (150, 4)) / 4).tolist()
    if huge:
        vectors[7] = [1e12, -1e12, 1e12, 0.5]
    rows = [*enumerate(vectors), (3, vectors[3])]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("inf")] * 4), (903, [1.0] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    df = df.withColumn("cluster", F.lit("given"))
    found = clustering.cluster_vectors(df, k=12, rounds=4, components=4).collect()
    x = [[math.floor(1024 * c) for c in v] for _, v in rows]
    cluster, distance, centers = clusters_by_hand([i for i, _ in rows], x, 12, 4)
    expected = Counter(zip([i for i, _ in rows], cluster, distance, strict=True))
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in found) == expected
    for r in found:
        assert r["centroid"] == [str(v) for v in centers[r["cluster"]]]
        assert r["inertia"] == sum(distance)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 4), (None, [0.25] * 4)], "vec_id bigint, embedding array<double>")
    found = clustering.cluster_vectors(df, components=4).collect()
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found} == {(1, 0, 0), (None, 1, 0)}
    assert clustering.cluster_vectors(df.limit(0), components=4).count() == 0


def test_registered_clusters_have_the_digest_of_their_centroid(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    rows = [r for r in rows if r["embedding"] is not None and len(r["embedding"]) == 64]
    x = [[math.floor(1024 * c) for c in r["embedding"]] for r in rows]
    cluster, distance, centers = clusters_by_hand([r["vec_id"] for r in rows], x, 8, 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    found = {r["vec_id"]: r for r in vector_clusters(spark, sf0001).collect()}
    assert len(found) == len(rows)
    for r, c, d in zip(rows, cluster, distance, strict=True):
        row = found[r["vec_id"]]
        assert (row["cluster"], row["distance"], row["centroid_sha256"]) == (c, d, digests[c])


def ranked_by_hand(docs, queries, k):
    lower = str.maketrans(ranking.UPPER, ranking.UPPER.lower())
    terms = [re.findall(ranking.TERM, (t or "").translate(lower)) for _, t in docs]
    counts = [Counter(t) for t in terms]
    n_docs, total = sum(bool(t) for t in terms), sum(map(len, terms))
    df = Counter(t for c in counts for t in c)
    out = []
    for item, q in queries:
        scores = []
        for (doc_id, _), found in zip(docs, counts, strict=True):
            m = 10 + 90 * sum(found.values()) * n_docs // total
            score = 0
            for t in set(re.findall(ranking.TERM, (q or "").translate(lower))) & found.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * found[t] // (1000 * found[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("grid", [ranking.GRID_TEXT, 300])
def test_ranking_equals_brute_force(spark, monkeypatch, grid):
    monkeypatch.setattr(ranking, "GRID_TEXT", grid)
    monkeypatch.setattr(ranking, "TERMS_AT_ONCE", 20)
    rng = random.Random(4)
    words = [f"W{i}" for i in range(60)] + ["Ünder", "a", "a_b", "É", "x-9", "日本語"]

    def some(n: int) -> str:
        return " ".join(words[min(int(rng.expovariate(0.06)), len(words) - 1)] for _ in range(n))

    docs = [(i, some(rng.choice([1, 5, 60]))) for i in range(120)]
    docs += [(200 + i, docs[5][1]) for i in range(30)]  # a group of equal texts
    docs += [docs[5], (300, None), (301, ""), (302, "?! --"), (303, some(5000))]
    queries = [(i, some(6)) for i in range(12)] + [(3, docs[5][1]), (50, None), (51, "unknown")]
    df = spark.createDataFrame(docs, DOCS).withColumns({c: F.lit("given") for c in ("id", "terms", "score")})
    asked = spark.createDataFrame(queries, "item_id bigint, text string").withColumn("query", F.lit(1))
    found = ranking.top_documents(df.repartition(3), asked, k=7).collect()
    assert sorted(map(tuple, found)) == ranked_by_hand(docs, queries, 7)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], DOCS)
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert ranking.top_documents(docs.limit(0), asked).count() == 0
    assert ranking.top_documents(docs, asked.limit(0)).count() == 0


def test_ranking_index_has_few_grids_a_file(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GRID_TEXT", 300)
    docs = spark.createDataFrame([(i, "some words " * 20) for i in range(40)], DOCS).coalesce(1)
    index, _ = ranking.build_index(docs)
    grids = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(grids) > 10
    assert max(grids) <= ranking.GRIDS_PER_FILE


def test_common_words_stay_encoded_while_rare_ones_pass(monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 20)
    with open(tokenizer_path(), encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    encoded: list[str] = []
    plain = encoder.vocabulary.encode_word

    def counted(word: str) -> list[int]:
        encoded.append(word)
        return plain(word)

    monkeypatch.setattr(encoder.vocabulary, "encode_word", counted)
    rare = ["".join(chr(97 + int(d)) for d in f"{i:03}") + "zq" for i in range(200)]
    parts = [encoder.encode(f"the cat, the cat, {word}") for word in rare]
    assert encoded.count("the") == encoded.count("cat") == 1
    ids = [i for word in ("the", "cat", ",", "the", "cat", ",") for i in plain(word)]
    assert parts == [np.array([*ids, *plain(word)], np.uint32).tobytes() for word in rare]
