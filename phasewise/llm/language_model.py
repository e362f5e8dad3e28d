"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Tokens fall into classes: each of the most frequent words is a class of its
own, and the other words share one class for each final letter.  The number of
words with a class of their own grows with the fourth root of the number of
distinct words, so that the counts of neighbouring classes, a square matrix,
grow with its square root.  The model
gives the next class from the last one: the score of a class is the product of
its vector with the vector predicted from the context, plus its bias.  Within
a class a word has its smoothed share of the class.  Spark gathers the word
counts and the counts of neighbouring classes over all texts learned from; the
vectors are then fitted in numpy to those counts, whose size is bounded by the
number of classes.  One matrix product normalises all contexts at once, so the
probabilities of all words, with one more for every unseen word, sum to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.frames import saved, table, with_text_result

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
END = ""
OWN_CLASS = 45  # times the fourth root of the number of distinct words
TAIL_CLASSES = 68
KNOWN_WORDS = 200_000


def tokens(text: str) -> list[str]:
    """Words with A-Z in lower case, then one end token, which no word can equal."""
    return [*WORDS(text.encode().lower().decode()), END]  # bytes have case only in ASCII


class Classes(dict):
    """The class of each word: its own for a frequent word, else one for its final character.

    Those of the words in ``known`` are looked up instead of worked out each time.
    """

    def __init__(self, frequent: list[str], known: Iterable[str] = ()):
        super().__init__({w: i for i, w in enumerate(frequent)})
        self.own = len(frequent)
        self.update([(w, self[w]) for w in known])

    def __missing__(self, word: str) -> int:
        last = ord(word[-1])
        return self.own + (last - 97 if 97 <= last <= 122 else 26 + last % (TAIL_CLASSES - 26))


class Numbers(dict):
    """Numbers of the known words; any other word is numbered behind them by its class."""

    def __init__(self, numbers: dict[str, int], classes: Classes):
        super().__init__(numbers)
        self.classes = classes
        self.known = len(numbers)

    def __missing__(self, word: str) -> int:
        return self.known + self.classes[word]


@dataclass
class Model:
    frequent: list[str]
    known: dict[str, int]
    tokens: int
    distinct: int
    transitions: np.ndarray
    tail_log: np.ndarray


def train_noise_contrastive(pairs: np.ndarray, size: int = 48, noise: int = 10, steps: int = 250,
                            seed: int = 7) -> np.ndarray:
    """Fit the model to counts of (context class, next class); return normalised log-probabilities.

    The expectation over the noise words is taken exactly instead of by drawing
    them, which turns each step into a few products of class-sized matrices.
    """
    n = len(pairs)
    rng = np.random.default_rng(seed)
    share = ((pairs.sum(0, dtype=np.float64) + 1) / (pairs.sum(dtype=np.float64) + n)).astype(np.float32)
    context_total = pairs.sum(1, dtype=np.float64)
    observed = pairs / np.maximum(context_total, 1)[:, None].astype(np.float32)  # each context by its own distribution
    importance = np.sqrt(context_total / max(context_total.max(), 1))[:, None].astype(np.float32)
    parameters = [*rng.normal(0, 0.1, (2, n, size)).astype(np.float32), np.log(share)]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    expected = noise * share
    log_noise = np.log(expected)
    # The arrays as large as the counts are made once and worked on in place.
    data, slope = np.empty((2, n, n), np.float32)
    for step in range(1, steps + 1):
        context, target, bias = parameters
        np.matmul(context, target.T, out=data)
        np.subtract(log_noise - bias, data, out=data)
        np.clip(data, -30, 30, out=data)
        np.exp(data, out=data)
        data += 1
        np.reciprocal(data, out=data)
        np.add(observed, expected, out=slope)
        slope *= data
        np.subtract(observed, slope, out=slope)
        slope *= importance
        gradients = [slope @ target - 1e-5 * context, slope.T @ context - 1e-5 * target, slope.sum(0)]
        rate = 0.05 * (1 - step / (steps + 1))
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    context, target, bias = parameters
    scores = np.matmul(context, target.T, out=data)
    scores += bias
    scores -= scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores, out=slope).sum(1, keepdims=True, dtype=np.float64)).astype(np.float32)
    return scores


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, the end token included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py() or ""))
            if len(seen) > KNOWN_WORDS * 2:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
                seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_pairs(docs: DataFrame, frequent: list[str], known: list[str]) -> np.ndarray:
    """How often each class follows each class over all texts; a text begins after an end token."""
    size = len(frequent) + TAIL_CLASSES
    shared = docs.sparkSession.sparkContext.broadcast((frequent, known))  # at most KNOWN_WORDS words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = Classes(*shared.value), np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                row = np.fromiter(map(classes.__getitem__, [END, *tokens(text.as_py() or "")]), np.int64)
                np.add.at(total, row[:-1] * size + row[1:], 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    pairs = np.zeros(size * size, np.float32)
    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").cast("float").alias("n"))
    # At most one row for each pair of classes.
    for batch in found.select(F.col("pair").cast("int"), "n").toArrow().to_batches():
        pairs[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return pairs.reshape(size, size)


def fit(docs: DataFrame, counts: DataFrame) -> Model:
    """Learn from all texts of ``docs``; ``counts`` holds their word counts."""
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    known = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    frequent = [END, *[w for w in known if w != END][: round(OWN_CLASS * totals["v"] ** 0.25)]]
    last = F.ascii(F.right("word", F.lit(1)))
    tail_class = F.when(last.between(97, 122), last - 97).otherwise(26 + last % (TAIL_CLASSES - 26))
    own = docs.sparkSession.createDataFrame([(w,) for w in frequent], "word string")
    tails = counts.join(F.broadcast(own), "word", "left_anti").groupBy(tail_class.alias("c")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    size = np.ones(TAIL_CLASSES)
    for r in tails:
        size[r["c"]] = r["n"] + r["v"] + 1
    transitions = train_noise_contrastive(class_pairs(docs, frequent, list(known)))
    transitions /= np.float32(np.log(10))
    return Model(frequent, known, totals["n"] or 0, totals["v"], transitions, np.log10(size))


SCORED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
    T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType()),
    T.StructField("rare", T.ArrayType(T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.IntegerType())]))),
])


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Per ``doc_id``: tokens, known tokens, unigram score and model score of the whole text (log10).

    A null text is empty and has one token, its end.  Words outside the bounded
    dictionary of frequent words get their counts by a join with ``counts``.
    Rows that share a ``doc_id`` are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value
        classes = Classes(m.frequent)
        # A word is numbered by its place among the known words, or behind them by its class.
        numbers = Numbers({w: i for i, w in enumerate(m.known)}, classes)
        kinds = np.array([*map(classes.__getitem__, m.known), *range(classes.own + TAIL_CLASSES)], np.int64)
        counts = np.log10(np.array([*m.known.values(), *[0] * (classes.own + TAIL_CLASSES)], np.float64) + 1)
        bottom = np.log10(m.tokens + m.distinct + 1)
        first = classes[END]

        def work(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                words = tokens(text)
                row = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                kind = kinds[row]
                rare = Counter([words[i] for i in np.flatnonzero(row >= len(m.known)).tolist()])
                tail = kind >= classes.own
                # A word of a shared class adds log(count + 1) less the log of the class's total.
                score = (m.transitions[np.concatenate([[first], kind[:-1]]), kind].sum(dtype=np.float64)
                         + counts[row[tail]].sum() - m.tail_log[kind[tail] - classes.own].sum())
                out.append({
                    "n_tokens": len(words), "n_known": int((row < len(m.known)).sum()),
                    "base": float(counts[row].sum() - bottom * len(words)), "score": float(score),
                    "rare": [{"word": w, "n": n} for w, n in rare.items()]})
            return out

        return work

    scored = with_text_result(docs.select("doc_id", "text"), "text", "s", SCORED, make, keep_text=False)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", "s.*"), "model-scores")
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
            .join(counts, "word").groupBy("row").agg(
                F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    joined = scored.drop("rare").join(rare, "row", "left")
    more = F.coalesce("more", F.lit(0.0))
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def held_out() -> Column:
    """Documents the model never learns from: a seventh, chosen by the id's checksum.

    Null for a document without an id, which is not learned from either.
    """
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a unigram model and the log-bilinear model."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    learned = docs.where(~held_out())
    counts = saved(word_counts(learned), "word-counts")
    model = fit(learned, counts)
    return score_texts(docs, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
