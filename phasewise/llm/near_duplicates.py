"""Join of near-duplicate texts by the Jaccard similarity of their word shingles.

Candidates come from MinHash bands: each text has several sequences of minima,
here called trees, and texts are candidates when a prefix of any of them is
equal.  The length of the prefixes is fixed before any text is read: the
longest at which a pair of the wanted similarity is found with the wanted
probability.  Candidates that hang together form a cluster; the shingle sets of
a cluster are then compared exactly, all with all, in blocks of bounded size.

Texts with equal shingle sets are one node from the start, and only counts, no
pairs, leave the comparison, so thousands of copies cost what one text costs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.components import connected_components
from phasewise.llm.frames import saved, table, with_text_result

TREES = 32
DEPTH = 12
CACHE_WORDS = 500_000
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 4_000_000
MARKS = 1 << 24
COLUMNS = 2048
ROWS = 256
_seeds = np.random.default_rng(514_229)
FACTORS = _seeds.integers(1, 1 << 31, (TREES, DEPTH), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class Codes(dict):
    """64-bit hashes of words, remembered for a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def shingles(text: str, width: int, codes: Codes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; a shorter text is one run, an empty one none."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    total = np.full(runs, len(words) if len(words) < width else width, np.uint64)
    for i in range(min(width, len(words))):
        total = (total ^ hashes[i: i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(total)


def prefix_length(similarity: float, recall: float) -> int:
    """Shorten the prefix from full depth until a pair of this similarity is found with probability ``recall``."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def _name(packed: bytes) -> bytes:
    """Identity of a set of shingles."""
    return hashlib.blake2b(packed, digest_size=16).digest()


def _sketches(width: int, length: int):
    """Per text an identity of its shingle set, the set's size, and one prefix for each tree."""
    codes, factors = Codes(), np.ascontiguousarray(FACTORS[:, :length]).reshape(-1, 1)

    def work(texts: list[str]) -> list[dict]:
        out = []
        for text in texts:
            own = shingles(text, width, codes)
            prefixes = []  # one number for each tree, which differs between trees
            if len(own):
                least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
                half = (own >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(own), 512):
                    np.minimum(least, (half[at: at + 512] * factors).min(1), out=least)
                prefixes = [int.from_bytes(hashlib.blake2b(row.tobytes(), digest_size=8, salt=bytes([tree])).digest(), "little", signed=True)
                            for tree, row in enumerate(least.reshape(TREES, length))]
            out.append({"name": _name(own.tobytes()), "size": len(own), "prefixes": prefixes})
        return out

    return work


SKETCH = T.StructType([T.StructField("name", T.BinaryType()), T.StructField("size", T.IntegerType()),
                       T.StructField("prefixes", T.ArrayType(T.LongType()))])
SET = T.StructType([T.StructField("own", T.BinaryType()), T.StructField("shingles", T.BinaryType())])


def _compare(similarity: float):
    """Exact similarities within two blocks of a cluster: links per text and the least text of each linked set."""
    def run(pdf):
        pdf = pdf.drop_duplicates("node").sort_values("node", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
        n, sizes = len(sets), np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(n), sizes)
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[column] > 1
        rank = np.cumsum(counts > 1) - 1
        owner, column = owner[shared], rank[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((n, n), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            held = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            common += held @ held.T
        # Matrices of wider numbers are made for some rows at a time.
        strips = [slice(at, at + ROWS) for at in range(0, n, ROWS)]
        linked = np.concatenate([common[s] >= similarity * (sizes[s, None] + sizes - common[s]) - 1e-6 for s in strips])
        np.fill_diagonal(linked, False)
        root = np.arange(n)
        while True:
            least = np.minimum(root, np.concatenate([np.where(linked[s], root, n).min(1) for s in strips]))
            least = least[least]
            if (least == root).all():
                break
            root = least
        first, i, j = pdf["part"].to_numpy(), pdf["i"].iloc[0], pdf["j"].iloc[0]
        # A block meets itself only in the pair (i, i), so that no link counts twice.
        counted = linked & ((first[:, None] != first[None, :]) | (i == j))
        copies = pdf["copies"].to_numpy()
        return pdf[["node"]].assign(links=np.concatenate([counted[s] @ copies for s in strips]), root=pdf["node"].to_numpy()[root])

    return run


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most rows of ``docs`` whose ``doc_id`` is not in ``wanted``, before their texts are shuffled.

    Each wanted id sets one of ``MARKS`` bits, sent to all tasks as at most
    ``MARKS / 64`` numbers.  No wanted row is lost; with many more ids than
    bits, fewer of the others are left out.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6).alias("word"), F.pmod(mark, F.lit(64)).cast("int").alias("bit")
    bits = wanted.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return (docs.select("*", word, bit).join(F.broadcast(bits), "word")
            .where(F.getbit("bits", F.col("bit")) == 1).select(docs.columns))


def near_duplicate_join(docs: DataFrame, text_col: str = "text", width: int = 5, similarity: float = 0.8,
                        recall: float = 0.99) -> DataFrame:
    """Give each row of ``docs`` its class of near duplicates and its number of links.

    ``docs`` has a long ``doc_id``.  Two texts are linked when their sets of
    ``width``-word shingles have a Jaccard similarity of at least
    ``similarity``; classes are the connected components of the links.  Returns
    ``doc_id``, ``text_hash`` (xxhash64 of the text, null as empty), ``class_id``
    (the least id in the class), ``n_links`` (other documents linked to this
    one, copies included) and ``keeper``, true for one row of each class.  A
    text of fewer words is one shingle; texts without words are copies of each
    other.  A row with a null id is a class of its own.  Rows that share an id
    are compared one by one, like any others.
    """
    length = prefix_length(similarity, recall)
    ids = docs.select("doc_id", F.col(text_col).alias("text"))
    hashed = ids.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    sketched = saved(with_text_result(hashed, "text", "s", SKETCH, lambda: _sketches(width, length), keep_text=False)
                     .select("doc_id", "text_hash", F.monotonically_increasing_id().alias("row"), "s.*"), "near-sketches")
    # A node is a set of shingles, numbered by its first row.
    nodes = saved(sketched.where("doc_id is not null").groupBy("name").agg(
        F.min(F.struct("doc_id", "row")).alias("least"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("prefixes").alias("prefixes"))
        .select("name", F.col("least.row").alias("node"), "least", "copies", "size", "prefixes"), "near-nodes")
    entries = nodes.select("node", F.explode("prefixes").alias("prefix"))
    groups = entries.groupBy("prefix").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = entries.join(groups.select("prefix", "first"), "prefix").where("node <> first").select(
        F.col("node").alias("u"), F.col("first").alias("v"))
    clusters = connected_components(candidates)
    clustered = clusters.join(nodes.select("node", "name", "copies", "size", "least.doc_id"), "node")
    # Both the number of texts and their length bound a block, so that long texts fit in memory too.
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    parts = saved(clustered.join(clustered.groupBy("component").agg(blocks.alias("parts")), "component")
                  .drop("size"), "near-clusters")

    def sets():
        codes = Codes()

        def work(texts: list[str]) -> list[dict]:
            found = [shingles(t, width, codes).tobytes() for t in texts]
            return [{"own": _name(s), "shingles": s} for s in found]

        return work

    # Another text with the same id has another name, and a repeated row is left out by the comparison.
    members = with_text_result(_marked(ids, parts).join(parts, "doc_id").drop("doc_id"), "text", "s", SET, sets, keep_text=False)
    members = members.where("s.own = name").select("node", "component", "parts", "copies", "s.shingles")
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    met = (members.withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    compared = saved(met.groupBy("component", "i", "j").applyInPandas(
        _compare(similarity), "node long, links long, root long"), "near-links")
    classes = connected_components(compared.select(F.col("node").alias("u"), F.col("root").alias("v")))
    firsts = classes.join(nodes.select("node", "least"), "node").groupBy("component").agg(F.min("least").alias("first"))
    linked = compared.groupBy("node").agg(F.sum("links").alias("links")).join(
        classes.join(firsts, "component").select("node", "first"), "node", "left")
    found = nodes.select("name", "node", "least", "copies").join(linked, "node", "left").select(
        "name", F.coalesce("first", "least").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    own = F.col("doc_id").isNull()
    return sketched.select("doc_id", "text_hash", "row", "name").join(found, "name", "left").select(
        "doc_id", "text_hash", F.when(~own, F.col("first.doc_id")).alias("class_id"),
        F.when(own, 0).otherwise(F.col("n")).cast("long").alias("n_links"),
        (own | (F.col("row") == F.col("first.row"))).alias("keeper"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicate_join(table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")
