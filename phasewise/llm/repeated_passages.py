"""Remove long byte strings that occur more than once in a collection.

A suffix array of the whole collection would bring equal strings together, but
sorting every suffix moves many times the size of the text.  A difference
cover avoids that.  The cover is a set of residues modulo ``PERIOD`` such that
any two positions can be shifted by the same amount, less than ``PERIOD``, to
land on covered residues.  So of two equal strings of ``length`` bytes, some
pair of covered positions at the same distance from their starts begins with
the same ``length - PERIOD + 1`` bytes.

1. Only the suffixes at covered positions (one in sixteen) are ranked: they are
   dealt into buckets, one bucket is sorted at a time, and a suffix is marked
   as tied when another one has the same prefix.
2. A start can only belong to a repeated string if a tied covered position
   follows within ``PERIOD`` bytes.  Just these suffixes are sorted by their
   first ``length`` bytes, again one bucket at a time.

Passages of a number of words are found in the same two steps, with a second
difference cover over the numbers of the words instead of the bytes.

Suffixes are ordered by 64-bit fingerprints of their prefixes, because only
equality matters.  The text itself stays in compressed blocks on storage; what
moves between tasks is packed fingerprints, and answers of one bit each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from phasewise.llm.frames import saved, table

PERIOD = 273
#: A perfect difference set: every residue modulo 273 is a difference of two of these.
COVER = np.array([1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256])
#: The same modulo 21, for positions counted in words.
WORD_PERIOD = 21
WORD_COVER = np.array([3, 6, 7, 12, 14])
#: Sets the fingerprints of passages apart from those of byte strings at the same place.
PASSAGE_MARK = np.uint64(0x5851F42D4C957F2D)
PASSAGE_WORDS = 51
#: White space of more than one byte.
WIDE_SPACES = [c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
IS_SPACE = np.array([chr(b).isspace() and b < 0x80 for b in range(256)])
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 32 << 20

RESULT = T.StructType([
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType()),
])


class Prints:
    """64-bit fingerprints of all substrings of one byte array, from running sums."""

    table = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    inverse = pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) < len(data):
            size = 1 << (len(data) - 1).bit_length()
            Prints.powers, Prints.inverses = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
                for b in (self.base, self.inverse))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[: len(data)], out=self.sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        value = (self.sums[starts + length] - self.sums[starts]) * self.inverses[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(29)
        return value


class Block:
    """The texts of one stored block, end to end."""

    def __init__(self, rows: bytes, text_col: str):
        self.table = pa.ipc.open_stream(rows).read_all().combine_chunks()
        texts = [(t or "").encode() for t in self.table.column(text_col).to_pylist()]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.prints = Prints(self.data)
        self.copies = [hashlib.blake2b(t, digest_size=8).digest() for t in texts]

    def covered(self, length: int) -> np.ndarray:
        """Positions of the difference cover that ``length`` more bytes of their text follow."""
        longest = int((self.ends - self.starts).max(initial=0))
        cover = (np.arange(longest // PERIOD + 1)[:, None] * PERIOD + COVER).ravel()
        return np.concatenate([np.zeros(0, np.int64), *(
            s + cover[: np.searchsorted(cover, e - s - length, "right")]
            for s, e in zip(self.starts, self.ends) if e - s >= length)])

    def find_words(self) -> None:
        """Set where the words of all texts start and end; words are what white space separates."""
        data = self.data.tobytes()
        for space in WIDE_SPACES:
            data = data.replace(space, b" " * len(space))
        inside = ~IS_SPACE[np.frombuffer(data, np.uint8)]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.starts] = edge[self.ends] = True
        before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
        self.word_starts = np.flatnonzero(after & (~before | edge))
        self.word_ends = np.flatnonzero(before & (~after | edge))

    def passages(self, words: int) -> np.ndarray:
        """Numbers of the words that start a passage of ``words`` words within their text."""
        first = np.arange(max(0, len(self.word_starts) - words + 1))
        limit = self.ends[np.searchsorted(self.ends, self.word_starts[first], "right")]
        return first[self.word_ends[first + words - 1] <= limit]

    def word_prints(self, first: np.ndarray, words: int) -> np.ndarray:
        starts = self.word_starts[first]
        return self.prints.at(starts, self.word_ends[first + words - 1] - starts)


def _pack(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted distinct keys by bucket; buckets are equal ranges of the key space."""
    edges = [(b << 64) // buckets for b in range(1, buckets)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]
    for b in range(buckets):
        if cuts[b] < cuts[b + 1]:
            yield b, keys[cuts[b]: cuts[b + 1]]


def _planes(keys: np.ndarray) -> bytes:
    """Byte planes of sorted keys; the leading ones compress to almost nothing."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unplanes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _ties(pdf):
    """Sort the keys of one bucket; answer which of them other blocks have too, and who has them first."""
    pdf = pdf.sort_values("block", ignore_index=True)
    keys = [_unplanes(k) for k in pdf["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    same = joined[order][1:] == joined[order][:-1]
    tied, later = np.zeros((2, len(joined)), bool)
    tied[order[1:][same]] = True
    tied[order[:-1][same]] = True
    later[order[1:][same]] = True
    pack = lambda bits: [np.packbits(b).tobytes() for b in np.split(bits, cuts)]
    return pdf[["block", "bucket"]].assign(tied=pack(tied), later=pack(later))


def _answers(keys: DataFrame) -> DataFrame:
    found = keys.groupBy("bucket").applyInPandas(_ties, "block long, bucket int, tied binary, later binary")
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "tied", "later"))).alias("answers"))


def _bits(answers: list | None, packed: list[tuple[int, np.ndarray]], field: str) -> np.ndarray:
    """The answers for the sorted keys of a block, in their order."""
    by = {a["bucket"]: a[field] for a in answers or ()}
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(by[b], np.uint8), count=len(k)).astype(bool) for b, k in packed)])


def _ranked(keys: np.ndarray, buckets: int, answers: list | None, field: str = "tied") -> np.ndarray:
    """For each key whether it occurs elsewhere, in this block or another."""
    distinct, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (_bits(answers, list(_pack(distinct, buckets)), field) | ((counts > 1) & (field == "tied")))[back]


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", length: int = 400, words: int | None = None,
                             apart: bool = False) -> DataFrame:
    """Find every ``length``-byte string of the texts that also starts somewhere else.

    With ``words``, every passage of so many whole words that occurs elsewhere
    is found too, however few bytes it has.  With ``apart``, the column
    ``strings`` (replaced if there) has the fields of ``passages`` as they are
    when only the ``length``-byte strings are removed.

    Texts are UTF-8 bytes; a null text is empty, and no match crosses from one
    row to another.  Every byte that such a string covers is removed, in all
    places where it occurs.  Repeated rows are copies like any others, so a row
    given twice loses all of its text if that is long enough.  All columns are
    kept; ``passages`` (replaced if there) gives ``n_bytes``, ``n_removed``,
    the removed ``spans`` as byte offsets, and the ``kept`` bytes, which may
    begin or end within a character.  ``length`` must be at least 320, and
    ``words`` at least 25.
    """
    short = length - PERIOD + 1
    if short < 48:
        raise ValueError("length must be at least 320")
    if words is not None and words < WORD_PERIOD + 4:
        raise ValueError("words must be at least 25")
    names = ["strings", "passages"] if apart else ["passages"]
    docs = docs.drop(*names)
    at = docs.columns.index(text_col)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        codec = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sizes = np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(at)), 0), np.int64)
            group = np.cumsum(sizes) // BLOCK_BYTES
            cuts = [*np.flatnonzero(np.diff(group, prepend=-1)), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=codec) as out:
                    out.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([int(sizes[a:b].sum())]), pa.array([sink.getvalue().to_pybytes()])],
                    names=["block", "size", "rows"])
                block += 1

    blocks = saved(docs.mapInArrow(store, "block long, size long, rows binary"), "passage-blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = max(8, math.ceil(total / BUCKET_BYTES))

    def sent(block: int, kind: int, keys: np.ndarray) -> pa.RecordBatch:
        packed = list(_pack(np.unique(keys), buckets))
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(packed), pa.int64()), pa.array([kind * buckets + b for b, _ in packed], pa.int32()),
             pa.array([_planes(k) for _, k in packed], pa.binary())], names=["block", "bucket", "keys"])

    def copy_keys(block: Block) -> np.ndarray:
        return np.frombuffer(b"".join(block.copies), np.uint64)

    def read(row: dict) -> Block:
        block = Block(row["rows"], text_col)
        if words is not None:
            block.find_words()
        return block

    def cover_keys(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Covered bytes, covered words, and the fingerprints of what follows the former, then the latter."""
        places = block.covered(short)
        prints = block.prints.at(places, short)
        if words is None:
            return places, np.zeros(0, np.int64), prints
        few = words - WORD_PERIOD + 1
        first = block.passages(few)
        first = first[np.isin(first % WORD_PERIOD, WORD_COVER)]
        return places, first, np.concatenate([prints, block.word_prints(first, few)])

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = read(row)
            yield sent(row["block"], 0, cover_keys(block)[2])
            yield sent(row["block"], 1, copy_keys(block))

    def split(answers: list | None, kind: int) -> list:
        return [a | {"bucket": a["bucket"] - kind * buckets} for a in answers or () if a["bucket"] // buckets == kind]

    def candidates(block: Block, answers: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]:
        """What may be repeated, in one text of each group of copies; and which texts have copies.

        Gives starts, ends and fingerprints, of byte strings first; and the number of these strings.
        """
        keys = copy_keys(block)
        copied = _ranked(keys, buckets, split(answers, 1))
        later = _ranked(keys, buckets, split(answers, 1), "later")
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        places, covered, prints = cover_keys(block)
        tied = _ranked(prints, buckets, split(answers, 0))
        covered = covered[tied[len(places):]]
        places = places[tied[: len(places)]]
        steps = np.zeros(len(block.data) + 1, np.int32)
        owner = np.searchsorted(block.ends, places, "right")
        np.add.at(steps, np.maximum(places - PERIOD + 1, block.starts[owner]), 1)
        np.add.at(steps, places + 1, -1)
        possible = np.cumsum(steps[:-1]) > 0
        for s, e, own in zip(block.starts, block.ends, first & ~later):
            possible[max(s, e - length + 1) if own else s: e] = False
        starts = np.flatnonzero(possible)
        ends, strings = starts + length, len(starts)
        if words is not None:
            passages = block.passages(words)
            # A tied word follows the start of a repeated passage within the period.
            following = np.searchsorted(covered, passages)
            near = np.append(covered, np.iinfo(np.int64).max)[following] < passages + WORD_PERIOD
            owner = np.searchsorted(block.ends, block.word_starts[passages], "right")
            passages = passages[near & (first & ~later)[owner]]
            starts = np.concatenate([starts, block.word_starts[passages]])
            ends = np.concatenate([ends, block.word_ends[passages + words - 1]])
        prints = block.prints.at(starts, ends - starts)
        prints[strings:] ^= PASSAGE_MARK
        return starts, ends, prints, strings, copied

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = read(row)
            yield sent(row["block"], 0, candidates(block, row["answers"])[2])

    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, RESULT) for n in names)])
    result_type = to_arrow_type(RESULT)

    def left(block: Block, starts: np.ndarray, ends: np.ndarray, copied: np.ndarray) -> pa.Array:
        """The texts of a block without the given stretches, and without long texts that have copies."""
        steps = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
        gone = np.cumsum(steps[:-1]) > 0
        results = []
        for s, e, copy in zip(block.starts, block.ends, copied):
            out = gone[s:e] | (copy and e - s >= length)
            edges = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            results.append({"n_bytes": int(e - s), "n_removed": int(out.sum()), "kept": block.data[s:e][~out].tobytes(),
                            "spans": [{"start": int(a), "end": int(b)} for a, b in edges]})
        return pa.array(results, result_type)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = read(row)
            starts, ends, prints, strings, copied = candidates(block, row["answers"])
            found = _ranked(prints, buckets, row["repeated"])
            strings = int(found[:strings].sum())
            starts, ends = starts[found], ends[found]
            results = [left(block, starts[:strings], ends[:strings], copied)] if apart else []
            if words is not None:
                passages = block.passages(words)
                passages = passages[copied[np.searchsorted(block.ends, block.word_starts[passages], "right")]]
                starts = np.concatenate([starts, block.word_starts[passages]])
                ends = np.concatenate([ends, block.word_ends[passages + words - 1]])
            results.append(left(block, starts, ends, copied))
            for batch in block.table.to_batches():
                yield pa.RecordBatch.from_arrays([*batch.columns, *results], names=schema.names)

    tied = saved(_answers(blocks.mapInArrow(cover, "block long, bucket int, keys binary")), "passage-cover")
    ranked = blocks.join(tied, "block", "left")
    repeated = saved(_answers(ranked.mapInArrow(suffixes, "block long, bucket int, keys binary"))
                     .withColumnRenamed("answers", "repeated"), "passage-suffixes")
    return ranked.join(repeated, "block", "left").mapInArrow(remove, schema)


def remaining_text(text_col: str = "text") -> Column:
    """The text without what ``passages`` removes, as valid UTF-8; a null text stays null."""
    kept = F.make_valid_utf8(F.col("passages.kept").cast("string"))
    return F.when(F.col("passages.n_removed") > 0, kept).otherwise(F.col(text_col))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur elsewhere are removed.

    ``text`` is what remains when passages of over 50 words that occur elsewhere are removed as well.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, words=PASSAGE_WORDS, apart=True).select(
        "doc_id", "strings.n_bytes", "strings.n_removed",
        F.size("strings.spans").cast("long").alias("n_spans"),
        F.sha2("strings.kept", 256).alias("kept_sha256"),
        remaining_text().alias("text"))
