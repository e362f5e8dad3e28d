"""Text operators against brute force, on small made-up rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phasewise.llm import (
    byte_pairs, components, fingerprints, language_model, languages, licences, near_duplicates, repeated_passages, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, nulls, empty, short and very long ones."""
    rng = random.Random(5)
    base, passage = words(rng, 300), words(rng, 120)
    edited = base.split()
    edited[150] = "changed"
    texts = [base, base, " ".join(edited), words(rng, 80) + " " + passage + " " + words(rng, 60), passage + words(rng, 200),
             None, "", "", " \n\t", "one", "two words", "two words", words(rng, 20_000), "a" * 30_000, "日本語 texte ½ 👍 it's  12,5\n\n x",
             base + " " + base, "'s 'll x y"]
    return [(i, t, "en", "s", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, empty):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i: i + 400] for t in texts.values() for i in range(len(t) - 399))
    found = repeated_passages.remove_repeated_passages(docs.withColumn("passages", F.lit(1)))
    assert set(found.columns) == {*docs.columns, "passages"}
    for r in found.collect():
        text = texts[r["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i: i + 400]] > 1:
                gone[i: i + 400] = b"\1" * 400
        assert bytes(r["passages"]["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert [tuple(s) for s in r["passages"]["spans"]] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        assert (r["passages"]["n_bytes"], r["passages"]["n_removed"]) == (len(text), sum(gone))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_repeated_passages_of_words(spark, docs, rows):
    """Passages of 51 words go whatever their length in bytes; those of 50 words stay."""
    rng = random.Random(6)
    short = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (50, 51, 60)]
    made = [words(rng, 30 + i) + f" x{i}{'\u3000' if i % 2 else ' '}" + p + f"\ny{i} " + words(rng, 20) for i, p in enumerate(short * 2)]
    made += [short[0] + " z", " " + short[1] + " copy", " " + short[1] + " copy", short[1].replace(" ", "\u00a0")] * 2
    texts = {r[0]: (r[1] or "") for r in rows} | dict(enumerate(made, 100))

    def passages(text):
        spans = [m.span() for m in re.finditer(r"\S+", text)]
        return [(a[0], b[1]) for a, b in zip(spans, spans[50:])]

    seen = Counter(t[a:b] for t in texts.values() for a, b in passages(t))
    seen_bytes = Counter(t[i: i + 400] for t in map(str.encode, texts.values()) for i in range(len(t) - 399))
    more = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(made, 100)], SCHEMA)
    for r in repeated_passages.remove_repeated_passages(docs.unionByName(more), words=51).collect():
        text = texts[r["doc_id"]]
        data = text.encode()
        gone = bytearray(len(data))
        for a, b in passages(text):
            if seen[text[a:b]] > 1:
                a, b = len(text[:a].encode()), len(text[:b].encode())
                gone[a:b] = b"\1" * (b - a)
        for i in range(len(data) - 399):
            if seen_bytes[data[i: i + 400]] > 1:
                gone[i: i + 400] = b"\1" * 400
        assert bytes(r["passages"]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        if r["doc_id"] in (100, 103):
            assert short[0].encode() in bytes(r["passages"]["kept"])
        if r["doc_id"] in (101, 102, 104, 105):
            assert r["passages"]["n_removed"] == len(short[(r["doc_id"] - 100) % 3])


def test_strings_and_passages_apart(spark, tmp_path):
    """Made-up texts: 60 shared words of 119 bytes are a repeated passage, but no repeated string of 400 bytes."""
    rng = random.Random(9)
    short = " ".join(rng.choice("abcdefgh") for _ in range(60))
    long = words(rng, 120)
    texts = [f"one {short} two", f"three {short} four", f"five {long} six", f"seven {long} eight", "alone", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in repeated_passages.repeated_passages(spark, str(tmp_path)).collect()}
    assert [found[i]["n_removed"] for i in range(6)] == [0, 0, *[len(f" {long} ".encode())] * 2, 0, 0]
    assert found[0]["kept_sha256"] == hashlib.sha256(texts[0].encode()).hexdigest()
    assert [found[i]["text"] for i in range(6)] == ["one  two", "three  four", "fivesix", "seveneight", "alone", None]


def test_passage_as_long_as_a_string(spark):
    """Made-up texts share 45 of their 51 words; each has just 400 bytes in all, but occurs once."""
    rng = random.Random(10)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared = [word(7) for _ in range(44)] + [word(6)]
    texts = [" ".join([*(word(6) for _ in range(3)), *shared, *(word(6) for _ in range(3))]) for _ in range(2)]
    assert [len(t) for t in texts] == [400, 400]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(df, words=51).collect()
    assert [r["passages"]["n_removed"] for r in found] == [0, 0]


@pytest.mark.parametrize("cover, period", [
    (repeated_passages.COVER, repeated_passages.PERIOD), (repeated_passages.WORD_COVER, repeated_passages.WORD_PERIOD)])
def test_difference_cover(cover, period):
    assert {(a - b) % period for a in cover.tolist() for b in cover.tolist()} == set(range(period))


def test_byte_pairs(docs, rows, empty, spark):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(docs.withColumn("ids", F.lit("x")), ranks, most=300)
    for r in byte_pairs.decode(encoded, ranks).collect():
        text = rows[r["doc_id"]][1] or ""
        assert r["ids"] == reference.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    assert byte_pairs.encode(empty, ranks).count() == 0
    # The fold and the worker's merge follow one rule.
    some = spark.createDataFrame([(w,) for w in ["x", " the", "straße", "zzzzzz", " qwxyzé"]], "w string")
    for r in some.select("w", byte_pairs.encoded_word(F.col("w"), ranks).alias("ids")).collect():
        assert r["ids"] == byte_pairs.merged(r["w"].encode(), ranks) == reference.encode_ordinary(r["w"])


def test_vocabulary_stays_out_of_the_plan(spark, capsys):
    """The driver keeps the text of every plan, several times over."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    found = byte_pairs.encoded_words(spark.createDataFrame([(" the",), ("qwxyzé",)], "word string"), ranks)
    found.explain(True)
    assert len(capsys.readouterr().out) < 100_000
    assert {r["word"]: r["ids"] for r in found.collect()} == {w: byte_pairs.merged(w.encode(), ranks) for w in (" the", "qwxyzé")}


def test_rare_words_are_merged_together():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    merges = byte_pairs.Merges(ranks)
    draw = random.Random(3)  # made-up words
    words = ["".join(draw.choices(" aeinorstlßé漢😀", k=draw.randint(1, 15))).encode() for _ in range(20_000)]
    words = [w for w in words if w not in ranks]
    start = time.process_time()
    alone = [byte_pairs.merged(w, ranks) for w in words]
    middle = time.process_time()
    together = merges.merged(words)
    assert time.process_time() - middle < middle - start
    assert together.to_pylist() == alone


def test_near_duplicates(docs, rows, empty):
    def runs(text):
        own = (text or "").split()
        return {tuple(own[i: i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [runs(r[1]) for r in rows]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = {i: {j for j in range(len(rows)) if j != i and alike(sets[i], sets[j])} for i in range(len(rows))}
    for r in near_duplicates.near_duplicate_join(docs).collect():
        assert r["n_links"] == len(links[r["doc_id"]])
        reach = {r["doc_id"]}
        while more := {j for i in reach for j in links[i]} - reach:
            reach |= more
        assert r["class_id"] == min(reach) and r["keeper"] == (r["doc_id"] == min(reach))
    assert near_duplicates.near_duplicate_join(empty).count() == 0


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    """More near copies than fit one block, all different, with null and repeated ids beside them."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 256)
    rng = random.Random(3)
    base = words(rng, 200).split()
    texts = [" ".join([*base[:k], f"new{i}", *base[k + 1:]]) for i in range(700) if (k := i % 200) >= 0]
    made = [(i, t) for i, t in enumerate(texts)] + [(None, "x"), (None, None), (900, "alone here"), (900, "alone here")]
    found = near_duplicates.near_duplicate_join(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert len(found) == len(made)
    group = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 700]
    assert {r["class_id"] for r in group} == {0} and {r["n_links"] for r in group} == {699}


def test_near_duplicates_with_shared_ids(spark):
    """Two texts under one id are judged apart, and one row of each class is the keeper."""
    rng = random.Random(4)
    a, b = words(rng, 100), words(rng, 100)
    made = [(7, a), (7, b), (3, a + " end"), (9, b + " end"), (9, b + " end"), (8, a)]
    found = near_duplicates.near_duplicate_join(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == [
        (3, 3, 2), (7, 3, 2), (7, 7, 2), (8, 3, 2), (9, 7, 2), (9, 7, 2)]
    assert sorted(r["doc_id"] for r in found if r["keeper"]) == [3, 7]


def test_marks_keep_every_wanted_row(spark, monkeypatch):
    docs = spark.range(-500, 500).selectExpr("id as doc_id", "'t' as text")
    wanted = docs.where("doc_id % 50 = 0").select("doc_id")
    ids = {r["doc_id"] for r in wanted.collect()}
    for marks in (64, 1 << 24):
        monkeypatch.setattr(near_duplicates, "MARKS", marks)
        kept = near_duplicates._marked(docs, wanted).collect()
        assert len(kept) < 500 and ids <= {r["doc_id"] for r in kept}
    assert len(kept) < 25


def test_components(spark):
    edges = [(1, 2), (2, 3), (5, 4), (7, 7), (None, 1), (9, 8), (8, 3), (1, 2)] + [(i, i + 1) for i in range(100, 160)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {1: 1, 2: 1, 3: 1, 8: 1, 9: 1, 4: 4, 5: 4} | {i: 100 for i in range(100, 161)}


def test_toxicity(spark, empty):
    """Made-up insults mark half of the labelled texts; others never seen must be told apart."""
    rng = random.Random(8)
    made = [(i, words(rng, 60) + (" grumblefoot " if i % 2 else " ") + words(rng, 60), "en", "s", 1) for i in range(400)]
    made += [(1000, None, "en", "s", 1), (1001, "", None, None, None)]
    docs = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None), (5, 1)], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    scores = {r["doc_id"]: r["toxicity"]["score"] for r in toxicity.score_toxicity(docs, index).collect()}
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(400))
    assert scores[1000] == scores[1001] < 0.3 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.score_toxicity(empty, toxicity.fit(empty, labels)).count() == 0


def test_nearest_examples_are_exact():
    rng = random.Random(1)
    idf = {f"t{i}": 1 + i / 50 for i in range(40)}
    examples = [{"doc_id": i, "toxic": i % 2, "counts": {f"t{rng.randrange(40)}": rng.randrange(1, 4) for _ in range(6)}} for i in range(500)]
    index = toxicity.Index(idf, examples, 15, 1.0)
    vectors = {e["doc_id"]: index.vector(e["counts"]) for e in examples}
    for _ in range(20):
        query = index.vector({f"t{rng.randrange(40)}": 1 for _ in range(8)})
        want = sorted((round(sum(w * v.get(t, 0) for t, w in query.items()), 9) for v in vectors.values()), reverse=True)[:15]
        assert [round(s, 9) for s, _ in index.nearest(query)] == pytest.approx(want)


def test_language_model(docs, rows, empty):
    counts = language_model.word_counts(docs)
    seen = Counter(t for r in rows for t in language_model.tokens(r[1] or ""))
    assert dict(map(tuple, counts.collect())) == dict(seen)
    model = language_model.fit(docs, counts)
    total = sum(seen.values())
    scored = {r["doc_id"]: r for r in language_model.score_texts(docs, model, counts).collect()}
    import math
    for i, text, *_ in rows:
        own = language_model.tokens(text or "")
        assert scored[i]["n_tokens"] == scored[i]["n_known"] == len(own)
        assert scored[i]["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own))
    # After every context the probabilities of all words and one unseen word sum to one.
    classes = language_model.Classes(model.frequent)
    each = {t: (classes[t], 0 if classes[t] < classes.own else math.log10(n + 1) - model.tail_log[classes[t] - classes.own]) for t, n in seen.items()}
    unseen = sum(10 ** (model.transitions[0, classes.own + c] - t) for c, t in enumerate(model.tail_log))
    assert sum(10 ** (model.transitions[0, c] + extra) for c, extra in each.values()) + unseen == pytest.approx(1)
    none = language_model.word_counts(empty)
    assert language_model.score_texts(empty, language_model.fit(empty, none), none).count() == 0


def test_fingerprints(spark, docs, rows):
    """The likeness of two fingerprints is close to the true Jaccard similarity of the texts, short ones included."""
    def shingles(text):
        w = re.split(r"\s+", (text or "").strip(" \t\n\x0b\f\r"))
        return {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))}

    prints = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), F.col("a.p") == F.col("b.p"), fingerprints.likeness(F.col("a.p"), F.col("b.p")))
    found = pairs.collect()
    assert len(found) == len(rows) * (len(rows) - 1) // 2
    for i, k, equal, near in found:
        a, b = shingles(rows[i][1]), shingles(rows[k][1])
        assert near == pytest.approx(len(a & b) / len(a | b), abs=0.12)
        assert equal == (a == b)
    # Made-up texts of one shingle each.
    short = spark.createDataFrame([(f"Pa{i}que eaux", f"Pa{i}que. ee") for i in range(300)], "a string, b string")
    assert short.select(F.max(fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"]))).first()[0] < 0.1


def test_licences(spark):
    notice = licences.NOTICES["Apache-2.0"]
    texts = ["x " * 3000 + notice + " y" * 3000, "RELEASED under the  MIT\nlicense!", "the version of the license", None, "",
             notice + " and " + licences.NOTICES["GPL-3.0"], "Licensed under CC BY-NC 4.0."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[x["licence"] for x in r["licences"]] for r in found] == [
        ["Apache-2.0"], ["MIT"], [], [], [], ["Apache-2.0", "GPL-3.0"], ["CC-BY-NC-4.0"]]


def test_licences_with_a_damaged_word(spark):
    """Any single word of a long notice may be broken or missing; the damage is made up for the test."""
    notice = licences.NOTICES["MIT-text"].split()
    texts = [" ".join(["some text", *notice[:i], *new, *notice[i + 1:], "more text"]) for i, w in enumerate(notice)
             for new in ([], [w[:1] + "-\n" + w[1:]])]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.NOTICES).collect()
    assert [[x["licence"] for x in r["licences"]] for r in found] == [["MIT-text"]] * len(texts)


def test_licence_headers_and_full_texts(spark):
    """Every notice is told from those of other licences and versions, between other words."""
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.")
    made = [("GPL-3.0", gnu), ("GPL-2.0", gnu.replace("version 3", "version 2")), ("AGPL-3.0", gnu.replace("GNU", "GNU Affero"))]
    made += [(name, text) for name, texts in licences.all_notices().items() for text in texts]
    assert {"LGPL-3.0", "ISC", "CC0-1.0", "BSD-3-Clause", "BSD-2-Clause", "MPL-2.0"} <= {name for name, _ in made}
    rows = [(i, f"words before it {text} and words behind") for i, (_, text) in enumerate(made)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    got = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in found}
    assert [(name, got[i]) for i, (name, _) in enumerate(made) if got[i] != [name]] == []


def test_alignment_is_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcdefgh") for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = licences.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_languages(spark, empty):
    """Made-up pages: clear texts, and pages without text on a host of one language."""
    text = {"en": "the house and the garden", "de": "das haus und der garten"}
    labelled = spark.createDataFrame([(i, text[g], g, "s", 1) for i, g in enumerate(["en", "de"] * 20)], SCHEMA)
    pages = [(i, f"http://{g}.example.{'de' if g == 'de' else 'com'}/{i}", f"<html lang='{g}'><p>{text[g]}</p>") for i, g in enumerate(["en", "de"] * 20)]
    pages += [(100, "http://de.example.de/x", "<html><p>12</p>"), (101, None, None), (102, "", "<html>"), (103, "nonsense", "das haus")]
    found = {r["page_id"]: r["lang"] for r in languages.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled).collect()}
    assert len(found) == len(pages) and all(found[i] == g for i, g in enumerate(["en", "de"] * 20))
    assert found[100] == "de" and found[103] == "de" and found[101] in ("en", "de")
    nothing = languages.identify_languages(spark.createDataFrame(pages[:2], "page_id long, url string, html string"), empty)
    assert [r["lang"] for r in nothing.collect()] == [None, None]


def test_ranks_cover_all_bytes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    first = open(path, "rb").readline().split()[0]
    assert base64.b64decode(first) and {bytes([b]) for b in range(256)} <= set(byte_pairs.read_ranks(path))


def test_rare_words_count_like_frequent_ones(spark, monkeypatch):
    """Made-up pages give the same evidence whether the workers know their words or a join finds them."""
    rng = random.Random(4)
    labelled = spark.createDataFrame(
        [(" ".join(f"{'xy'[i % 2]}{rng.randrange(60)}" for _ in range(30)), "ab"[i % 2]) for i in range(40)], "text string, lang string")
    pages = spark.createDataFrame(
        [(i, f"<p>{' '.join(f'{rng.choice("xy")}{rng.randrange(90)}' for _ in range(i))}</p>") for i in range(60)], "page_id long, html string")

    def evidence():
        return {r["page_id"]: r["likelihood"] for r in languages.text_evidence(pages, *languages.word_model(labelled)).collect()}

    known = evidence()
    monkeypatch.setattr(languages, "SHARED_WORDS", 5)
    joined = evidence()
    assert len(known) == 60 and known.keys() == joined.keys()
    for page, values in known.items():
        assert joined[page] == pytest.approx(values)
