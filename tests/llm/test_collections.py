"""Vector search, source mixing and the pipeline."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from phasewise.llm import mixing, nearest_vectors
from tests.conftest import data_dir


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.normal(scale=0.4, size=(3000, 16))).astype(np.float32)
    vectors[500:1500] = vectors[500]  # a third of the rows are equal
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15), (None, [1.0] * 16)]
    df = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_vectors.nearest(df).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(np.float64), 0
    for q, near in found.items():
        scores = (exact * exact[q]).sum(1)
        want = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len(set(want) & {i for i, _ in near})
        assert len(near) == 20 and [s for _, s in near] == pytest.approx([scores[i] for i, _ in near])
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.9 * 20 * len(found)
    assert nearest_vectors.nearest(df.limit(0)).count() == 0
    assert nearest_vectors.nearest(df.where("vec_id < 3")).count() == 2


def test_exponent(spark):
    sizes = [1000, 400, 100, 10]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(sizes)] + [("none", 0)], "source string, tokens long")
    a = mixing.source_exponent(df, repetition=3.0)
    assert 100 ** (1 - a) == pytest.approx(3.0, rel=1e-6)
    a = mixing.source_exponent(df, entropy=1.2)
    weights = [n**a / sum(m**a for m in sizes) for n in sizes]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.2, rel=1e-6)


def test_mix(spark):
    made = [(i, "a b c d", "large") for i in range(600)] + [(1000 + i, "a b c d", "small") for i in range(100)]
    made += [(2000, "a b", None), (2001, None, "large"), (2002, "", "blank")]
    df = spark.createDataFrame(made, "doc_id long, text string, source string")
    drawn = mixing.mix_sources(df, repetition=2.0).collect()
    assert {r["doc_id"] for r in drawn} == {r[0] for r in made}
    assert len({(r["doc_id"], r["epoch"]) for r in drawn}) == len(drawn)
    some = Counter()
    for r in mixing.mix_sources(df, entropy=0.5, budget=1000).collect():
        some[r["source"]] += r["n_tokens"]
        weight = r["weight"]
        assert 0 <= weight <= 1
    assert 1000 <= sum(some.values()) + 12 and sum(some.values()) <= 1012
    assert mixing.mix_sources(df.limit(0), repetition=2.0).count() == 0


def test_documents_without_evidence_stay(spark, tmp_path):
    """No labels, or a few of which half are toxic, are no reason to drop a clean document."""
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(i, f"made{i} text{i % 7} of{i % 3} words", "en", "s", 1) for i in range(60)] + [(60, None, "en", "s", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    for n in (0, 20):
        folder = tmp_path / str(n)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert pipeline.drop_toxic(spark, docs, str(folder)).count() == 61


def test_pipeline(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    sizes = {}
    kept = docs
    for name, stage in pipeline.STAGES:
        kept = pipeline.saved(stage(spark, kept, data_dir("sf0.001")), "test")
        sizes[name] = kept.count()
        if name != "tokens":
            assert kept.schema.simpleString() == docs.schema.simpleString()
    assert docs.count() >= sizes["toxicity"] >= sizes["near duplicates"] == sizes["repeated passages"] <= sizes["source mix"] == sizes["tokens"]
    text = " ".join(f"made{i}" for i in range(90))  # made up for the test, as are the rows with it
    odd = spark.createDataFrame([(1, text), (1, text), (1, "another text"), (2, text + " x"), (None, text), (None, None)], "doc_id long, text string")
    left = pipeline.drop_near_duplicates(spark, odd, data_dir("sf0.001")).collect()
    assert sorted(map(str, left)) == sorted(map(str, odd.filter("doc_id is null or doc_id = 1").distinct().collect()))
    nothing = docs.limit(0)
    for _, stage in pipeline.STAGES:
        nothing = stage(spark, nothing, data_dir("sf0.001"))
    assert nothing.count() == 0
