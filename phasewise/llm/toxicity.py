"""Toxicity scores from the nearest labelled examples under exact TF-IDF cosine.

Terms are words and their first four and five letters, so that inflected forms
meet.  Terms that occur significantly more often in toxic examples make up the
vocabulary; each example with any of them is a sparse unit vector.  The
vectors are kept as inverted lists in blocks, with the largest weight of each
term in each block.  A text visits blocks by descending upper bound and stops
once no remaining block can hold a nearer example, so the neighbours are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from phasewise.llm.frames import saved, table, with_text_result
from phasewise.llm.near_duplicates import Codes, shingles

WORD = re.compile(r"[^\W\d_]+")
EXAMPLES = 20_000
CHANCE_TERMS = 0.05  # how many terms may be expected to stand out in toxic examples by chance
BLOCK = 64
CACHE_WORDS = 500_000

RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("evidence", T.ArrayType(T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("similarity", T.DoubleType()),
        T.StructField("toxic", T.IntegerType())]))),
])


def terms(word: str) -> set[str]:
    return {word, *(f"{word[:n]}*" for n in (4, 5) if len(word) >= n)}


class Index:
    """Block-max inverted index of the labelled examples."""

    def __init__(self, idf: dict[str, float], examples: list, neighbours: int, prior_weight: float):
        self.idf, self.k, self.prior_weight = idf, neighbours, prior_weight
        self.number = {t: i for i, t in enumerate(sorted(idf))}
        vectors = [(self.vector(e["counts"]), e) for e in examples]
        found = sorted((v for v in vectors if v[0]), key=lambda v: (max(v[0], key=v[0].get), v[1]["doc_id"]))
        self.ids = np.array([e["doc_id"] for _, e in found], np.int64)
        self.toxic = np.array([e["toxic"] for _, e in found], np.int32)
        self.prior = (sum(e["toxic"] for e in examples) + 0.5) / (len(examples) + 1)
        self.lists: list[dict[int, tuple[np.ndarray, np.ndarray]]] = []
        self.most = np.zeros((math.ceil(len(found) / BLOCK), len(self.number)), np.float64)
        for b in range(len(self.most)):
            lists: dict[int, list] = {}
            for at, (v, _) in enumerate(found[b * BLOCK: (b + 1) * BLOCK]):
                for t, w in v.items():
                    lists.setdefault(t, []).append((at, w))
            self.lists.append({t: (np.array([a for a, _ in p]), np.array([w for _, w in p])) for t, p in lists.items()})
            for t, p in lists.items():
                self.most[b, t] = max(w for _, w in p)

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        weights = {self.number[t]: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.number}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: weights[t] / norm for t in sorted(weights)}

    def nearest(self, query: dict[int, float]) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine as (cosine, position); ties go to the earlier position."""
        bounds = self.most[:, list(query)] @ np.array(list(query.values()))
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best) == self.k and bounds[b] < best[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for t, w in query.items():
                if t in self.lists[b]:
                    at, weights = self.lists[b][t]
                    scores[at] += w * weights
            best = sorted([*best, *((round(float(scores[i]), 12), int(b) * BLOCK + int(i)) for i in np.flatnonzero(scores))],
                          key=lambda x: (-x[0], x[1]))[: self.k]
        return best

    def judge(self, counts: dict[str, int]) -> dict:
        """Votes weighted by closeness, drawn towards the overall share of toxic examples."""
        best = self.nearest(q) if (q := self.vector(counts)) else []
        if not best:
            return {"score": 0.0, "evidence": []}
        near = np.array([s for s, _ in best])
        at = np.array([i for _, i in best])
        weight = 1 / (1.05 - np.minimum(near, 1))
        score = (weight @ self.toxic[at] + self.prior_weight * self.prior) / (weight.sum() + self.prior_weight)
        return {"score": float(score), "evidence": [
            {"doc_id": int(self.ids[i]), "similarity": s, "toxic": int(self.toxic[i])} for s, i in best[:3]]}


def _least_shingles():
    codes = Codes()

    def work(texts: list[str]) -> list[list[int]]:
        runs = [shingles(t, 5, codes) for t in texts]
        return [[int(r.min() >> np.uint64(1)), int((r * np.uint64(0x9E3779B97F4A7C15)).min() >> np.uint64(1))]
                if len(r) else [0, 0] for r in runs]

    return work


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, neighbours: int = 15,
        prior_weight: float = 1.0) -> Index:
    """Learn vocabulary, weights and index from at most ``examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left
    out, and a document labelled both ways counts as toxic.  When there are more
    labels, those whose hashed id comes first are taken.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    rows = F.broadcast(chosen)  # at most ``examples`` rows of two numbers
    texts = docs.select("doc_id", "text").join(rows, "doc_id")
    # Near copies would pass words of one text off as words of many; they share one of two least shingles.
    texts = with_text_result(texts, "text", "near", T.ArrayType(T.LongType()), _least_shingles)
    for i in range(2):
        first = Window.partitionBy(F.get("near", F.lit(i)), "toxic").orderBy("doc_id")
        texts = texts.withColumn("n", F.row_number().over(first)).where("n = 1").drop("n")
    texts = saved(texts.drop("near"), "toxicity-examples")

    def count(batches):
        seen: Counter = Counter()
        toxic: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic")):
                own = {t for w in set(WORD.findall((text.as_py() or "").lower())) for t in terms(w)}
                seen.update(own)
                if label.as_py():
                    toxic.update(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), pa.array([toxic[t] for t in seen], pa.int64())],
            names=["term", "seen", "toxic"])

    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n = sum(totals.values())
    counts = texts.mapInArrow(count, "term string, seen long, toxic long").groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    # Log-likelihood gained by giving the examples with a term their own share of toxic ones.  Chance alone
    # gains x with a probability of at most exp(-x), so among all terms hardly one passes by chance.
    share = totals.get(1, 0) / max(n, 1)
    clean = F.col("seen") - F.col("toxic")
    gain = F.col("toxic") * F.log(F.col("toxic") / (F.col("seen") * share)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("seen") * (1 - share)))).otherwise(0.0)
    tested = saved(counts.where(f"toxic > 0 and toxic > seen / 2 and toxic > seen * {share}").select("term", "seen", gain.alias("gain")),
                   "toxicity-terms")
    found = tested.where(F.col("gain") > math.log(max(counts.count(), 1) / CHANCE_TERMS)).collect()
    idf = {r["term"]: math.log((1 + n) / (1 + r["seen"])) + 1 for r in found}

    def vectors(texts: list[str]) -> list[dict[str, int]]:
        return [Counter(t for w in WORD.findall(x.lower()) for t in terms(w) if t in idf) for x in texts]

    kind = T.MapType(T.StringType(), T.IntegerType())
    rows = with_text_result(texts, "text", "counts", kind, lambda: lambda x: [list(c.items()) for c in vectors(x)], keep_text=False)
    return Index(idf, [r.asDict() for r in rows.collect()], neighbours, prior_weight)


def score_toxicity(docs: DataFrame, index: Index, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (replaced if there): ``score`` from 0 to 1 and the nearest examples as ``evidence``.

    A null or empty text, or one without any term of the vocabulary, has no
    evidence against it and scores 0, whatever the share of toxic examples.
    Without labels that holds for every text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the number of examples

    def make():
        index, known, judged = shared.value, {}, {}

        def work(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                counts: Counter = Counter()
                for w in WORD.findall(text.lower()):
                    if (own := known.get(w)) is None:
                        if len(known) >= CACHE_WORDS:
                            known.clear()
                        own = known[w] = tuple(t for t in terms(w) if t in index.number)
                    if own:
                        counts.update(own)
                key = tuple(sorted(counts.items()))
                if key not in judged:
                    if len(judged) >= 50_000:
                        judged.clear()
                    judged[key] = index.judge(counts)
                out.append(judged[key])
            return out

        return work

    return with_text_result(docs, text_col, "toxicity", RESULT, make, keep_text)


def held_out() -> Column:
    """Documents whose toxicity labels are never learned from: a quarter, chosen by the id's checksum.

    Null for a document without an id, whose label is not learned from either.
    """
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs, fit(docs, labels), keep_text=False)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"), "toxicity.evidence")
