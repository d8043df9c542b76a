"""Corpus operators against plain Python, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casaflow.llm import (
    bpe,
    credentials,
    innerproduct,
    language,
    lattice,
    licenses,
    mixing,
    neardup,
    notices,
    quality,
    revisits,
)
from casaflow.llm.queries import tokenizer_path
from casaflow.session import materialize

WORDS = [f"word{i}" for i in range(3000)]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_tokens_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(tokenizer_path())
    rng = random.Random(1)
    texts = ["".join(rng.choice("aabn'sthe <|>!.9ΣİŉK\x1céß\n") for _ in range(80)) for _ in range(300)]
    texts += ["", "a" * 5000, "<|endoftext|> Hi<|startoftext|>", "it's ΑΣ 1234", "\0", None]
    found = bpe.tokenize(spark.createDataFrame([(t,) for t in texts], "text string"), tokenizer_path())
    for row in found.collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("small", [neardup.SMALL, 0])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(neardup, "SMALL", small)
    rng = random.Random(2)
    texts: list[str | None] = []
    for _ in range(12):
        words = prose(rng, rng.choice([7, 60, 200])).split()
        for _ in range(6):
            copy = words[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, None, "", "", "!!", texts[0], "one two"]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a is not None and b is not None:
                if a == b or neardup.similarities([a], [b])[0] >= neardup.SIMILARITY:
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    smallest = {g: group.index(g) for g in set(group)}
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert found == {i: smallest[g] for i, g in enumerate(group)}


def test_near_copies_are_found_and_other_texts_kept(spark):
    rng = random.Random(12)
    rows, origin = [], []
    passage = prose(rng, 60)
    for n in (20, 40, 80, 150, 300):
        for _ in range(60):
            words = prose(rng, n).split()
            copy = [rng.choice(WORDS) if rng.random() < 0.03 else w for w in words]
            drop = rng.randrange(n)
            rows += [" ".join(words), " ".join(copy[:drop] + copy[drop + 1 :])]
            origin += [len(origin), len(origin)]
    # Texts that only share a passage, or the same words in another order.
    rows += [f"{prose(rng, 70)} {passage}" for _ in range(60)]
    rows += [" ".join(rng.sample(passage.split(), 60)) for _ in range(20)]
    origin += range(len(origin), len(rows))
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id bigint, text string")
    found = [r["class_id"] for r in neardup.near_duplicates(docs).orderBy("doc_id").collect()]
    copies = [i for i, o in enumerate(origin) if i != o]
    assert sum(found[i] == origin[i] for i in copies) >= 0.9 * len(copies)
    assert all(found[i] == i for i, o in enumerate(origin) if i == o)


def test_signatures_estimate_weighted_similarity():
    element = np.arange(1, 201, dtype=np.uint64)
    a, b = np.random.default_rng(3).uniform(0.2, 3, (2, 200))
    sets = [neardup.dart_signatures(element, np.zeros(200, int), w, 1, 2000)[0] for w in (a, b)]
    truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((sets[0] == sets[1]).mean() - truth) < 0.05


@pytest.mark.parametrize(("small", "block"), [(lattice.SMALL, lattice.BLOCK), (3, 4), (0, 512)])
def test_vector_links_and_top_products(spark, monkeypatch, small, block):
    monkeypatch.setattr(lattice, "SMALL", small)
    monkeypatch.setattr(lattice, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = [list(base[i % 12] + 0.12 * rng.normal(size=16)) for i in range(100)]
    vectors[5] = vectors[17]
    rows = [(i, [float(x) for x in v], i % 12 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    x = np.array(vectors)
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(100) % 12 % 2
    near = (units @ units.T >= 0.93) & (label[:, None] == label)
    found = {r["vec_id"]: r for r in lattice.link_vectors(df).collect()}
    assert [found[i]["n_links"] for i in range(100)] == (near.sum(1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(100, 104))

    top = innerproduct.top_products(df, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.vstack([x, np.zeros(16), x[0]]))
    ids = np.array([*range(100), 101, 103])
    expected = []
    for query in (0, 50):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        expected += [(query, k + 1, int(ids[i]), int(score[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, top)) == expected


def test_strongly_negative_products_are_kept():
    query = np.full((32, 1), 30_000.0)
    candidates = np.repeat(-1_000_000.0 - np.arange(8.0)[None, :], 32, 0)
    ((found, scores),) = innerproduct.best(query, candidates, np.array([-1]), np.arange(8), 5)
    assert found.tolist() == [0, 1, 2, 3, 4]
    assert scores.tolist() == (query.T @ candidates)[0, :5].tolist()


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randrange(200)) for i in range(3000)]
    sized = spark.createDataFrame(rows, "id bigint, source string, size bigint")
    found = mixing.copies(sized, mixing.source_plan(sized)).collect()
    total, taken, target = sum(r[2] for r in rows), Counter(), {}
    for r in found:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 200 for s, t in target.items())


def test_mix_follows_preferences(spark):
    rng = random.Random(13)
    rows = [
        (i, rng.choice("aab"), rng.randrange(1, 60), rng.choice([0.0, 0.1, 1.0, 1.0, 3.0, 40.0 * rng.random()]))
        for i in range(6000)
    ]
    rows.append((-1, "b", 10, None))
    sized = spark.createDataFrame(rows, "id bigint, source string, size bigint, liking double")
    sized = materialize(sized.withColumns({"target": F.lit("given"), "rank": F.lit(1)}), "sized")
    plan = mixing.source_plan(sized, preference="liking")
    found = {r["id"]: r for r in mixing.copies(sized, plan, "liking").collect()}
    for source in "ab":
        own = [r for r in rows if r[1] == source]
        target = found[own[0][0]]["target"]
        # Expected copies in plain Python: the rate at which the target is met.
        low, high = 0.0, 1e6
        for _ in range(200):
            rate = (low + high) / 2
            words = sum(size * min(2.0, rate * (liking or 0)) for _, _, size, liking in own)
            low, high = (rate, high) if words < target else (low, rate)
        reachable = sum(2 * size for _, _, size, liking in own if liking)
        taken = sum(found[r[0]]["taken"] for r in own)
        assert taken == pytest.approx(min(target, reachable), abs=60)
        for value in (0.0, 0.1, 1.0, 3.0):
            some = [r for r in own if r[3] == value]
            mean = sum(found[r[0]]["copies"] for r in some) / len(some)
            assert mean == pytest.approx(min(2.0, low * value), abs=0.1)


def test_weak_parts_need_their_complements(spark):
    # Credentials made up for the test.
    key = "AKIA" + "B7" * 8
    texts = [
        f"é user=marvin7 at https://db.example.org {key} pass: hunter22",
        "user=marvin7 and nothing else",
        "user=marvin7 " + "x" * 500 + " pass=hunter22",
        "token=token:abcdefg Token = 'abcdef'",
        None,
    ]
    df = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = [r["secret_spans"] for r in credentials.find_secrets(df).orderBy("id").collect()]
    kinds = [[s["kind"] for s in spans] for spans in found]
    assert kinds == [["identifier", "endpoint", "access", "secret"], [], [], ["assign"], []]
    start, end, _ = found[0][2]
    assert texts[0][start:end] == key


def test_names_with_underscores_are_linked(spark):
    # Credentials made up for the test.
    texts = [
        "id AKIA" + "B7" * 8 + "\naws_secret_access_key=" + "wJa/lrX+" * 5,
        "DB_USER=root\nDB_PASS=hunter22",
        "login=admin pwd=hunter22 api_key=abcdefgh",
        "monkey=hunter22 superuser=root",
    ]
    df = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = [r["secret_spans"] for r in credentials.find_secrets(df).orderBy("id").collect()]
    kinds = [[s["kind"] for s in spans] for spans in found]
    assert kinds == [["access", "secret"], ["identifier", "secret"], ["identifier", "secret", "assign"], []]


def spans_by_hand(text: str) -> list[tuple[int, int, str]]:
    """The plain kinds of secrets, by Python's own regular expressions."""
    found = []
    for order, kind in enumerate(credentials.STRONG):
        for m in re.finditer(credentials.STRONG[kind], text):
            if kind == "assign" and len(m[1]) < 6 or kind == "access" and len(m[0]) < 20:
                continue
            found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("chunk", [credentials.CHUNK, 3])
def test_plain_secrets_and_redaction_equal_a_plain_scan(spark, monkeypatch, chunk):
    monkeypatch.setattr(credentials, "CHUNK", chunk)
    # Credentials made up for the test.
    rng = random.Random(14)
    bits = ["secret=hunter22 ", "é token: 'abc' ", "AKIA" + "Z9" * 8 + "\n", "0123456789abcdef" * 2, "words ", "pwd=hunter22 ", "user=bo "]
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 9, 60]))) for _ in range(60)]
    df = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = credentials.find_secrets(df)
    found = found.withColumn("clean", credentials.redacted(F.col("text"), F.col("secret_spans")))
    for r in found.collect():
        text, spans = r["text"], [tuple(s) for s in r["secret_spans"]]
        assert [s for s in spans if s[2] in credentials.STRONG] == spans_by_hand(text)
        at, clean = 0, ""
        for start, end, _ in spans:
            clean += text[at : max(start, at)] + (credentials.MARK if end > at else "")
            at = max(at, end)
        assert r["clean"] == clean + text[at:]


def test_passwords_in_urls_are_redacted(spark):
    # Credentials made up for the test.
    texts = ["see postgres://app:hunter22@db.example.org/x", "http://example.org:80/a@b", "https://example.org/"]
    df = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = credentials.find_secrets(df).orderBy("id")
    found = found.select("secret_spans", credentials.redacted(F.col("text"), F.col("secret_spans")).alias("clean"))
    rows = found.collect()
    assert [[s["kind"] for s in r["secret_spans"]] for r in rows] == [["url"], [], []]
    assert [r["clean"] for r in rows] == ["see postgres://[secret]@db.example.org/x", *texts[1:]]


def test_a_text_full_of_secrets_is_scanned_in_time(spark):
    # Credentials made up for the test.
    df = spark.range(1).select(F.repeat(F.lit("token=abcdef1 "), 100_000).alias("text"))
    found = credentials.find_secrets(df)
    clean = credentials.redacted(F.col("text"), F.col("secret_spans"))
    row = found.select(F.size("secret_spans"), F.length(clean)).first()
    assert tuple(row) == (100_000, 100_000 * len("[secret] "))


def test_scope_is_the_gap_between_parts(spark):
    # Credentials made up for the test.
    long = "auth: " + "Zx9/" * 150
    texts = [
        f"{long}\nclient_id=shop7",
        f"client_id=shop7\n{long}",
        f"client_id=shop7 {'- ' * 98}pass=hunter22",
        f"client_id=shop7 {'- ' * 101}pass=hunter22",
        f"{long} {'- ' * 101}client_id=shop7",
    ]
    df = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    found = [r["secret_spans"] for r in credentials.find_secrets(df).orderBy("id").collect()]
    assert [len(spans) for spans in found] == [2, 2, 2, 0, 0]


def test_language_of_switched_texts():
    rng = random.Random(6)
    parts = {"x": ["thra", "ing", "ness", "oth"], "y": ["ción", "mente", "ado", "llo"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    runs = [(lang, text(lang, 30)) for lang in "xy" for _ in range(60)]
    model = language.fit([r for _, r in runs], [lang for lang, _ in runs], steps=15)
    words = language.split([text("x", 300) + " " + text("y", 400)], digits=False)
    chain = language.forward_backward(model.emissions(words), words.doc, model.moves)
    assert (chain.labels().argmax(1) == np.repeat([0, 1], [300, 400])).mean() > 0.98


def test_rules_learn_a_conjunction(spark):
    rng = random.Random(7)
    rows = [(rng.random(), rng.random()) for _ in range(2000)]
    df = spark.createDataFrame([(a, b, int(a > 0.3 and b < 0.6)) for a, b in rows], "a double, b double, label int")
    model = quality.learn_rules(df, ["a", "b"])
    right = df.where((model.score() >= 0.5).cast("int") == F.col("label")).count()
    assert right > 1900
    assert quality.learn_rules(df.limit(0), ["a", "b"]).bias == 0


def test_notices_are_found_in_place(spark):
    rng = random.Random(8)
    rows = []
    for i, (name, texts) in enumerate(licenses.NOTICES.items()):
        rows.append((i, f"{prose(rng, 40)} {texts[-1]} {prose(rng, 40)}", name))
    rows += [(90, prose(rng, 300), None), (91, None, None), (92, "", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, name string")
    found = licenses.find_notices(df).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(r[0], r[2]) for r in rows if r[2]}
    assert all(r["first_word"] == 40 for r in found)


def test_licences_get_their_own_names():
    rng = random.Random(11)
    texts = notices.full_texts()
    gnu = notices.GNU.format(notices.GPL)
    cases = [(name, text) for name, (text,) in texts.items()]
    cases += [
        ("MIT", "Licensed under the MIT License"),
        ("ISC", "SPDX-License-Identifier: ISC"),
        ("CC0-1.0", "released under CC0 1.0"),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
        ("CC-BY-4.0", "licensed under CC BY 4.0"),
        ("EPL-2.0", "under the Eclipse Public License 2.0"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-2.0", gnu + "; either version 2 of the License, or (at your option) any later version."),
        ("AGPL-3.0", notices.NOTICES["AGPL-3.0"][0]),
    ]
    docs = [f"{prose(rng, 30)} {text} {prose(rng, 30)}" for _, text in cases]
    found = licenses.known_notices().scan(docs)
    assert [(m.text, m.name) for m in found] == [(i, name) for i, (name, _) in enumerate(cases)]


def test_revisits_take_the_latest_earlier_response(spark):
    schema = (
        "record_id string, url string, captured_at timestamp, kind string, status int, "
        "headers map<string,string>, body string"
    )
    at = [F.lit(f"2025-01-01 {h}").cast("timestamp") for h in ("01:00:00", "05:00:00", "05:30:00")]
    rows = [
        ("a", "https://www.x.org/p/", None, "response", 200, {"ETag": "1", "Server": "s"}, "old"),
        ("b", "http://x.org/p?utm_source=f", None, "response", 200, {"ETag": "2", "Age": "9"}, "new"),
        ("c", "http://X.org/p#top", None, "revisit", 304, {"etag": 'W/2', "Date": "now", "Server": "t"}, None),
        ("d", "http://y.org/p", None, "revisit", 304, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    time = F.when(F.col("record_id") == "a", at[0]).when(F.col("record_id") == "b", at[1]).otherwise(at[2])
    found = {r["record_id"]: r for r in revisits.resolve_revisits(df.withColumn("captured_at", time)).collect()}
    assert (found["c"]["base_id"], found["c"]["outcome"]) == ("b", "resolved")
    assert dict(map(tuple, found["c"]["headers"])) == {"age": "9", "date": "now", "etag": "W/2"}
    assert found["d"]["outcome"] == "missing"


def test_languages_are_corrected_and_others_dropped(spark):
    rng = random.Random(10)
    parts = {"x": ["thra", "ing", "ness", "oth"], "y": ["ción", "mente", "ado", "llo"], "z": ["szcz", "yków", "prze"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))

    rows = [(i, text("xy"[i % 2]), "xy"[i % 2], "s", 1) for i in range(200)]
    rows += [(200, text("x"), "y", "s", 1), (201, text("y"), None, "s", 1), (202, text("z"), None, "s", 1)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "").collect()
    expected = {i: "xy"[i % 2] for i in range(200)} | {200: "x", 201: "y"}
    assert {r["doc_id"]: r["lang"] for r in kept} == expected


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None, "s", 10), (2, "?! 12", None, "s", 5), (3, None, None, "s", 0)]
    docs = spark.createDataFrame([*rows, (4, "...", "en", "s", 3)], DOCS)
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert [(r["doc_id"], r["lang"]) for r in kept] == [(1, None)]


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_handles_odd_and_empty_tables(spark, scratch, empty):
    rng = random.Random(9)
    rows = [(i, prose(rng, 30), "en", "s", 1) for i in range(20)]
    rows += [rows[0], (None, None, None, None, None), (50, "", None, None, None), (51, "?!", "en", "s", 2)]
    docs = spark.createDataFrame([] if empty else rows, DOCS).withColumn("size", F.lit("extra"))
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in found} <= set(range(20))
    assert bool(found) != empty


@pytest.mark.parametrize("empty", [True, False])
def test_operators_take_empty_tables_and_clashing_columns(spark, empty):
    clashing = ["size", "text_key", "bands", "language", "token_ids", "secret_spans", "label", "key", "cell", "rank"]
    rows = [(1, "one two three", [1.0, 2.0]), (1, "one two three", [1.0, 2.0]), (None, None, None)]
    docs = spark.createDataFrame([] if empty else rows, "doc_id bigint, text string, embedding array<double>")
    docs = docs.withColumns({name: F.lit("given") for name in clashing})
    model = language.fit([], [])
    found = {
        "near": neardup.near_duplicates(docs),
        "links": lattice.link_vectors(docs, id_col="doc_id"),
        "secrets": credentials.find_secrets(docs),
        "tokens": bpe.tokenize(docs, tokenizer_path()),
        "languages": language.identify(docs, model),
    }
    counts = {name: len(df.collect()) for name, df in found.items()}
    assert counts == dict.fromkeys(found, 0 if empty else 3)
    assert licenses.find_notices(docs).count() == 0
    top = innerproduct.top_products(docs, F.lit(True), id_col="doc_id").collect()
    assert [r["score"] for r in top] == ([] if empty else [256 * 256 + 512 * 512] * 2)
