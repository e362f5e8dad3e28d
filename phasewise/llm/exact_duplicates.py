"""Exact duplicates by a Grace hash: texts are dealt to buckets until each fits a table in memory.

1. Every task puts the texts it reads into a hash table and hands on each different text
   once, with the number of its copies.  So a text that fills a third of the collection
   reaches the next step once per task, not once per copy.
2. The texts are dealt to buckets by the low bits of their hash.  A bucket whose different
   texts exceed the memory of a table is dealt again by more bits, until all fit.  The
   sizes are known from step 1, so a text itself is moved once, into its last bucket.
3. Each bucket is read into a table that compares whole texts.

The tables are Python dictionaries: open addressing, with keys compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from phasewise.llm.frames import saved, table

TABLE_BYTES = 32 << 20
READ_ROWS = 1024
ROW_BYTES = 200  # about what a task needs to remember one row


class _Table:
    """Different texts with the number of their copies and the row with the greatest id."""

    def __init__(self):
        self.slots: dict[bytes, int] = {}
        self.copies: list[int] = []
        self.best: list[tuple] = []
        self.bytes = 0

    def add(self, text: bytes, copies: int, rank: tuple) -> int:
        """Count a text and return its slot; ``rank`` orders rows and is unique."""
        slot = self.slots.setdefault(text, len(self.copies))
        if slot == len(self.copies):
            self.copies.append(copies)
            self.best.append(rank)
            self.bytes += len(text)
        else:
            self.copies[slot] += copies
            self.best[slot] = max(self.best[slot], rank)
        return slot


def _rank(row_id, place: int) -> tuple:
    """Rows without an id rank lowest, and of one id given twice the first row ranks highest."""
    return (row_id is not None, row_id if row_id is not None else 0, -place)


def _local_copies(docs: DataFrame, table_bytes: int) -> DataFrame:
    """One row per document; the copies a task has seen share ``local``, and the best of them has the text."""
    id_type = docs.schema["id"].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("local", T.LongType()), T.StructField("best", T.BooleanType()),
        T.StructField("copies", T.LongType()), T.StructField("hash", T.LongType()),
        T.StructField("n_bytes", T.LongType()), T.StructField("text", T.BinaryType())])
    arrow_schema = to_arrow_schema(schema)

    def flush(seen: _Table, rows: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        texts = list(seen.slots)
        for at in range(0, len(rows), READ_ROWS):
            out = []
            for place, (row_id, slot) in enumerate(rows[at:at + READ_ROWS], at):
                best = -seen.best[slot][2] == place
                text = texts[slot] if best else None
                out.append((row_id, first + slot, best, seen.copies[slot] if best else None,
                            int.from_bytes(hashlib.sha256(text).digest()[:8], "big", signed=True) if best else None,
                            len(text) if best else None, text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*out), arrow_schema)], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows, first = _Table(), [], TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, READ_ROWS):
                part = batch.slice(start, READ_ROWS)
                for row_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    # Lower-casing bytes changes A to Z only.
                    rows.append((row_id, seen.add((text or b"").lower(), 1, _rank(row_id, len(rows)))))
                if seen.bytes + len(rows) * ROW_BYTES > table_bytes:
                    yield from flush(seen, rows, first)
                    first += len(seen.copies)
                    seen, rows = _Table(), []
        yield from flush(seen, rows, first)

    return docs.select("id", "text").mapInArrow(run, schema)


def deal_to_buckets(texts: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Add ``bucket``, such that the different texts of each bucket take at most ``table_bytes``.

    ``texts`` has their ``hash`` and ``n_bytes``.  Buckets start with as many bits of the
    hash as the whole size asks for; those that are too large take two more bits until they
    fit.  A bucket of a single text is never split.
    """
    sizes = texts.groupBy("hash").agg(F.max("n_bytes").alias("n_bytes"))
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(0, (2 * total // table_bytes)).bit_length()
    dealt = texts.withColumn("bucket", F.col("hash").bitwiseAND(F.lit((1 << bits) - 1)))
    sizes = sizes.withColumn("bucket", F.col("hash").bitwiseAND(F.lit((1 << bits) - 1)))
    while bits < 62:
        large = saved(sizes.groupBy("bucket").agg(F.sum("n_bytes").alias("held"), F.count("*").alias("texts"))
                      .where((F.col("held") > table_bytes) & (F.col("texts") > 1))
                      .select("bucket", F.lit(True).alias("too_large")), "large-buckets")
        if large.isEmpty():
            break
        bits += 2
        # A finer bucket keeps the low bits of the one it comes from, so no other bucket has its number.
        finer = F.when(F.col("too_large"), F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))).otherwise(F.col("bucket"))
        dealt = dealt.join(large, "bucket", "left").withColumn("bucket", finer).drop("too_large")
        sizes = sizes.join(large, "bucket", "left").withColumn("bucket", finer).drop("too_large")
    return dealt


def _compare(texts: DataFrame) -> DataFrame:
    """The group of every ``local`` text: the id that stays, its size, and whether this text holds the row that stays."""
    schema = T.StructType([
        T.StructField("local", T.LongType()), T.StructField("keep_id", texts.schema["id"].dataType),
        T.StructField("group_size", T.LongType()), T.StructField("holds_kept", T.BooleanType()),
        T.StructField("text_sha256", T.StringType())])
    arrow_schema = to_arrow_schema(schema)

    def result(seen: _Table, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        digests = [hashlib.sha256(text).hexdigest() for text in seen.slots]
        out = [(local, seen.best[slot][1] if seen.best[slot][0] else None, seen.copies[slot],
                -seen.best[slot][2] == local, digests[slot]) for local, slot in rows]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*out), arrow_schema)], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows, current = _Table(), [], None
        for batch in batches:
            for start in range(0, batch.num_rows, READ_ROWS):
                columns = (c.to_pylist() for c in batch.slice(start, READ_ROWS).columns)
                for bucket, local, row_id, copies, text in zip(*columns):
                    if bucket != current:
                        yield from result(seen, rows)
                        seen, rows, current = _Table(), [], bucket
                    rows.append((local, seen.add(text, copies, _rank(row_id, local))))
        yield from result(seen, rows)

    return (texts.select("bucket", "local", "id", "copies", "text")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when they are identical after lower-casing A to Z.  Columns:
    ``id_col``; ``keep_id``, the greatest id of the group; ``group_size``; ``kept``, true
    for exactly one row of each group; ``text_sha256`` of the lower-cased text.

    A null text counts as empty.  Rows without an id take part; one of them stays only if
    its group has no id, and ``keep_id`` is then null.  Of rows given twice one stays.  Other
    columns have no effect.  ``table_bytes`` bounds the texts a task holds at a time.
    """
    rows = saved(_local_copies(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), table_bytes),
                 "local-copies")
    groups = _compare(deal_to_buckets(rows.where("best"), table_bytes))
    return rows.select("id", "local", "best").join(groups, "local").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("best") & F.col("holds_kept")).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return exact_duplicates(table(spark, folder, "documents"))
