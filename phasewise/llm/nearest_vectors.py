"""Nearest vectors by inner product with an inverted multi-index.

Each half of a vector is quantised by its own codebook, so that two codes name
one of many fine cells.  A query scores the centroids of both halves and visits
cells in the order of the summed distance, kept by a heap, until it has seen a
set share of all vectors; the vectors of these cells are then scored exactly.
The share is measured beforehand: it is the smallest that finds the wanted part
of the true neighbours within a bounded sample.  Codebooks grow with the
collection, so that cells get finer and the share falls.  Cells are visited in
order, so the summed distance of the last one tells a task which of its cells a
query visits; no lists of cells are sent.

Equal vectors are stored once, with the ids that can be among the nearest.  The
cells are packed into chunks of bounded size, so a cell that holds much of the
collection is spread over many chunks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phasewise.llm.frames import saved, table

SAMPLE = 12_000
CHUNK = 8_192
QUERIES = 1_024


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T - (centres * centres).sum(1) / 2, 1)
        for c in range(len(centres)):
            if (own := nearest == c).any():
                centres[c] = points[own].mean(0)
    return centres


class MultiIndex:
    """Two codebooks, the number of vectors per cell, and the share of all vectors a query visits."""

    def __init__(self, sample: np.ndarray, codes: int, k: int, recall: float):
        rng = np.random.default_rng(11)
        self.half = sample.shape[1] // 2
        self.books = [_codebook(part, codes, rng) for part in (sample[:, : self.half], sample[:, self.half:])]
        self.counts = np.bincount(self.cells(sample), minlength=len(self.books[0]) * len(self.books[1]))
        tests = rng.choice(len(sample), min(300, len(sample)), replace=False)
        scores = sample[tests] @ sample.T
        scores[np.arange(len(tests)), tests] = -np.inf
        near = np.argsort(-scores, 1)[:, : min(k, len(sample) - 1)]
        cells, needed = self.cells(sample), []
        for q, best in zip(sample[tests], near):
            seen, when = 0, {}
            for cell in self.walk(q, len(sample))[0]:
                seen += self.counts[cell]
                when[cell] = seen
            needed.extend(when[c] / len(sample) for c in cells[best])
        self.share = float(np.quantile(needed, recall)) if needed else 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (np.argmax(part @ b.T - (b * b).sum(1) / 2, 1)
                         for part, b in zip((vectors[:, : self.half], vectors[:, self.half:]), self.books))
        return first * len(self.books[1]) + second

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Inner products of both halves with the centroids of their codebooks."""
        return [(part @ b.T).astype(np.float64) for part, b in zip((query[: self.half], query[self.half:]), self.books)]

    def visited(self, query: np.ndarray, cells: np.ndarray, least: float) -> np.ndarray:
        """Which of ``cells`` a walk visits that ended at the summed inner product ``least``."""
        first, second = self.scores(query)
        codes = np.divmod(cells, len(self.books[1]))
        return first[codes[0]] + second[codes[1]] >= least - 1e-6

    def walk(self, query: np.ndarray, wanted: float) -> tuple[list[int], float]:
        """Cells by descending summed inner product of their centroids, until ``wanted`` vectors are seen; and the last sum."""
        scores = self.scores(query)
        a, b = (np.argsort(-s, kind="stable") for s in scores)
        sa, sb = (-s[o] for s, o in zip(scores, (a, b)))
        a, b, sa, sb = a.tolist(), b.tolist(), sa.tolist(), sb.tolist()
        heap, found, seen, width, last = [(sa[0] + sb[0], 0, 0)], [], 0, len(b), 0.0
        while heap and seen < wanted:
            last, i, j = heapq.heappop(heap)
            cell = a[i] * width + b[j]
            if self.counts[cell]:
                found.append(cell)
                seen += int(self.counts[cell])
            if j + 1 < width:
                heapq.heappush(heap, (sa[i] + sb[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (sa[i + 1] + sb[0], i + 1, 0))
        return found, -last


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One ``id`` and float ``vector`` per row that takes part.

    Null ids, null or empty vectors, zero vectors and vectors with null or
    non-finite components are left out; of rows with one id the least vector stays.
    """
    v = F.col(vector_col)
    good = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    return (vectors.where(F.col(id_col).isNotNull() & good).select(F.col(id_col).cast("long").alias("id"), v.cast("array<float>").alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = 0.95, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """For each id divisible by ``every``, its ``k`` nearest other vectors by inner product.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    inner product in double precision; ties go to the smaller id.  Vectors must
    have one length; see ``usable`` for those that take no part.
    """
    spark = vectors.sparkSession
    rows = saved(usable(vectors, id_col, vector_col), "vectors")
    result = f"query_id long, rank int, {id_col} long, score double"
    total = rows.count()
    if total < 2:
        return spark.createDataFrame([], result)
    by_id = Window.partitionBy("vector").orderBy("id")
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest, the query's own left out.
    stored = (rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    share = min(1.0, 1.2 * SAMPLE / total)
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(SAMPLE).select("vector")
    sample = np.array([r["vector"] for r in picked.collect()] or [rows.first()["vector"]], np.float32)
    codes = int(np.clip(round(total**0.5 / 2), 4, 256))
    index = MultiIndex(np.unique(sample, axis=0), codes, k, recall)
    shared = spark.sparkContext.broadcast(index)  # bounded by the number of codes

    def place(batches):
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            matrix = flat.reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in matrix], pa.binary()), batch.column(1), pa.array(shared.value.cells(matrix), pa.int32())],
                names=["vector", "ids", "cell"])

    placed = saved(stored.select("vector", "ids").mapInArrow(place, "vector binary, ids array<long>, cell int"), "vector-cells")
    index.counts = np.zeros_like(index.counts)
    for r in placed.groupBy("cell").count().collect():  # at most one row for each cell
        index.counts[r["cell"]] = r["count"]
    distinct = int(index.counts.sum())
    # Small cells share a chunk; a large cell has several of its own.
    first, parts = np.zeros((2, len(index.counts)), np.int64)
    chunks, filled = 0, 0
    for cell, n in enumerate(index.counts):
        parts[cell] = max(1, -(-n // CHUNK))
        if filled + n > CHUNK and filled:
            chunks, filled = chunks + 1, 0
        first[cell] = chunks
        if n > CHUNK:
            chunks += int(parts[cell])
        else:
            filled += n
    layout = spark.sparkContext.broadcast((index, first, parts, index.share * distinct))
    spots = spark.createDataFrame([(c, int(first[c]), int(parts[c])) for c in np.flatnonzero(index.counts).tolist()], "cell int, first int, parts int")
    chunked = (placed.join(F.broadcast(spots), "cell")
               .withColumn("chunk", (F.col("first") + F.pmod(F.xxhash64("vector"), "parts")).cast("int"))
               .groupBy("chunk").agg(F.collect_list(F.struct("cell", "vector", "ids")).alias("stored")))

    def visit(batches):
        index, first, parts, wanted = layout.value
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                part = batch.slice(at, QUERIES)
                ids = part.column(0).to_pylist()
                matrix = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(ids), -1)
                visits: dict[int, list] = {}
                for row, query in enumerate(matrix):
                    cells, least = index.walk(query, wanted)
                    spans = set(zip(first[cells].tolist(), parts[cells].tolist()))
                    for chunk in {start + part for start, n in spans for part in range(n)}:
                        visits.setdefault(chunk, []).append({"id": ids[row], "vector": query.tobytes(), "least": least})
                yield pa.RecordBatch.from_arrays([pa.array(visits.keys(), pa.int32()), pa.array(visits.values(), visit_type)], names=["chunk", "queries"])

    visit_type = pa.list_(pa.struct([("id", pa.int64()), ("vector", pa.binary()), ("least", pa.float64())]))
    asked = rows.where(F.col("id") % every == 0).select("id", "vector").mapInArrow(
        visit, "chunk int, queries array<struct<id:long,vector:binary,least:double>>")

    def score(batches):
        index = layout.value[0]
        for batch in batches:
            for queries, stored in zip(batch.column(0), batch.column(1)):
                stored = stored.values
                cells, ids = stored.field("cell").to_numpy(), stored.field("ids").to_pylist()
                matrix = _matrix(stored.field("vector")).astype(np.float64)
                asked, near, scores = [], [], []
                for q in queries.values.to_pylist():
                    query = np.frombuffer(q["vector"], np.float32)
                    rows = np.flatnonzero(index.visited(query, cells, q["least"]))
                    query = query.astype(np.float64)
                    rough = matrix[rows] @ query
                    if len(rows) > k + 1:
                        cut = np.partition(rough, len(rows) - k - 1)[len(rows) - k - 1]
                        rows = rows[rough >= cut - 1e-9 * abs(cut)]
                    exact = (matrix[rows] * query).sum(1)
                    found = sorted((-s, i) for s, r in zip(exact.tolist(), rows) for i in ids[r] if i != q["id"])[:k]
                    asked += [q["id"]] * len(found)
                    near += [i for _, i in found]
                    scores += [-s for s, _ in found]
                yield pa.RecordBatch.from_arrays([pa.array(asked, pa.int64()), pa.array(near, pa.int64()), pa.array(scores, pa.float64())],
                                                 names=["query_id", "near", "score"])

    found = asked.join(chunked, "chunk").select("queries", "stored").mapInArrow(score, "query_id long, near long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "near")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("near").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"))
