"""Byte-pair encoding of whole documents by a ranked vocabulary, and decoding.

The most frequent distinct words of the collection are encoded once, by Spark's
higher-order functions: a fold over the word's bytes merges the neighbours of
lowest rank until none has a rank.  The ranks are the value of a subquery, an
array of small maps found by checksum.  The encoded words, a bounded number, go to the workers
as a dictionary.  Rarer words are merged there by the same rule, many at a time.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasewise.llm.frames import SLICE_ROWS, table, with_text_result

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
FREQUENT_WORDS = 50_000
LONGEST_FOLDED = 64
CACHE_WORDS = 500_000
WORDS_AT_ONCE = 4096
SLOTS = 1 << 14
SLOTS_TYPE = "array<map<string,int>>"
UNRANKED = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file on the driver's disk: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _written(ranks: dict[bytes, int]) -> str:
    """The ranks as JSON; bytes are written as the characters of ISO 8859-1, so that pieces can be map keys."""
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for piece, number in ranks.items():
        key = piece.decode("latin-1")
        slots[zlib.crc32(key.encode()) % SLOTS][key] = number
    return json.dumps(slots)


def encoded_word(word: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of one word (a text that the pattern does not split), with Spark functions only."""
    return _let(F.from_json(F.lit(_written(ranks)), SLOTS_TYPE), lambda found: _folded(word, found))


def encoded_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every ``word``.

    The ranks come from a subquery, because the driver writes a literal out in every text of the plan.
    """
    written = words.sparkSession.createDataFrame([(_written(ranks),)], "slots string")
    found = words.withColumn("slots", written.select(F.from_json("slots", SLOTS_TYPE)).scalar())
    return found.select("word", _let(F.col("slots"), lambda slots: _folded(F.col("word"), slots)).alias("ids"))


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def _folded(word: Column, slots: Column) -> Column:
    none = F.array().cast("array<int>")

    def rank(piece: Column) -> Column:
        return F.coalesce(slots[(F.crc32(piece.cast("binary")) % SLOTS).cast("int")][piece], F.lit(UNRANKED))

    def merge(state: Column, _) -> Column:
        """Join the leftmost pair of lowest rank and rank its new neighbours."""
        def join(at: Column) -> Column:
            pieces = F.concat(F.slice(state.pieces, 1, at - 1),
                              F.array(F.concat(state.pieces[at - 1], state.pieces[at])),
                              F.slice(state.pieces, at + 2, F.size(state.pieces)))
            return _let(pieces, lambda p: F.struct(p.alias("pieces"), F.concat(
                F.slice(state.pairs, 1, F.greatest(at - 2, F.lit(0))),
                F.when(at > 1, F.array(rank(F.concat(p[at - 2], p[at - 1])))).otherwise(none),
                F.when(at < F.size(p), F.array(rank(F.concat(p[at - 1], p[at])))).otherwise(none),
                F.slice(state.pairs, at + 2, F.size(state.pairs))).alias("pairs")))

        return _let(F.array_min(state.pairs), lambda least: F.when(
            F.coalesce(least, F.lit(UNRANKED)) == UNRANKED, state,
        ).otherwise(_let(F.array_position(state.pairs, least).cast("int"), join)))

    whole = F.decode(word.cast("binary"), "ISO-8859-1")
    single = F.filter(F.split(whole, ""), lambda c: c != "")
    start = _let(single, lambda p: F.struct(p.alias("pieces"), F.when(F.size(p) > 1, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(p) - 1, F.lit(1))), lambda i: rank(F.concat(p[i - 1], p[i])),
    )).otherwise(none).alias("pairs")))
    merged = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, merge, lambda s: s.pieces)
    return _let(rank(whole), lambda r: F.when(r != UNRANKED, F.array(r)).otherwise(F.transform(merged, rank)))


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same rule for one word in Python; a heap of pairs keeps very long words fast."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))      # piece i is word[i:ends[i]]; merged pieces have end 0
    before = list(range(-1, len(word) - 1))
    heap = [(ranks[p], i, i + 2) for i in range(len(word) - 1) if (p := word[i: i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= len(word) or ends[middle] != end:
            continue
        ends[i], ends[middle] = end, 0
        if end < len(word):
            before[end] = i
            if (p := word[i: ends[end]]) in ranks:
                heapq.heappush(heap, (ranks[p], i, ends[end]))
        if (left := before[i]) >= 0 and (p := word[left:end]) in ranks:
            heapq.heappush(heap, (ranks[p], left, end))
    return [ranks[word[i:e]] for i, e in enumerate(ends) if e]


class Merges:
    """The same rule for many short words at once, one merge of each word at a time.

    Pieces are known by their ids, so a rank is found by the ids of two neighbours.
    """

    def __init__(self, ranks: dict[bytes, int]):
        joined = {ranks[p[:i]] << 32 | ranks[p[i:]]: r for p, r in ranks.items()
                  for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks}
        self.pairs = np.array([*sorted(joined), np.iinfo(np.int64).max])
        self.ranks = np.array([*(joined[k] for k in sorted(joined)), UNRANKED], np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of joined neighbours; an id of -1 stands for no piece."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], UNRANKED)

    def merged(self, words: list[bytes]) -> pa.ListArray:
        """Token ids of each word."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max()) + 1              # a row for each word, with at least one empty place at its end
        ids = np.full((len(words), width), -1, np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        pairs = np.full(ids.shape, UNRANKED, np.int32)
        pairs[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        piece, pair = ids.ravel(), pairs.ravel()  # views; before the first place of a row lies an empty one
        after, before = np.arange(1, ids.size + 1), np.arange(-1, ids.size - 1)
        rows = np.arange(len(words))
        while len(rows):
            at = rows * width + pairs[rows].argmin(1)
            ranked = pair[at] != UNRANKED
            rows, at = rows[ranked], at[ranked]
            gone = after[at]
            following, previous = after[gone], before[at]
            piece[at], piece[gone], pair[gone] = pair[at], -1, UNRANKED
            after[at], before[following] = following, at
            pair[at] = self.rank(piece[at], piece[following])
            pair[previous] = self.rank(piece[previous], piece[at])
        left = ids >= 0
        return _lists(left.sum(1), ids[left])


def _lists(sizes: np.ndarray | list[int], values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


class Encoder:
    """Encodes texts in one task.  Every distinct word has a number, by which its ids are found."""

    def __init__(self, known: dict[str, list[int]], ranks: dict[bytes, int], merges: Merges):
        self.known, self.ranks, self.merges = list(known), ranks, merges
        self.known_ids = pa.array(known.values(), pa.list_(pa.int32()))
        self.find = regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        """Keep only the frequent words."""
        self.ids = self.known_ids
        self.numbers = defaultdict(count(len(self.known)).__next__, zip(self.known, count()))

    def learned(self, words: list[bytes]) -> pa.ListArray:
        """Token ids of new words."""
        alone, order = [], []
        for i in sorted(range(len(words)), key=lambda i: len(words[i])):
            (alone if words[i] in self.ranks or len(words[i]) > LONGEST_FOLDED else order).append(i)
        parts = [self.merges.merged([words[i] for i in order[start: start + WORDS_AT_ONCE]])
                 for start in range(0, len(order), WORDS_AT_ONCE)]
        parts.append(pa.array([merged(words[i], self.ranks) for i in alone], pa.list_(pa.int32())))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(order + alone)))

    def __call__(self, texts: list[str]) -> pa.ListArray:
        before = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, self.find(t)), np.int64) for t in texts]
        new = [*islice(reversed(self.numbers), len(self.numbers) - before)][::-1]
        self.ids = pa.concat_arrays([self.ids, self.learned([w.encode() for w in new])])
        ids = self.ids.take(pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
        ends = ids.offsets.to_numpy()[np.cumsum([0, *map(len, found)])]
        for word in new:
            if len(word) > LONGEST_FOLDED:
                del self.numbers[word]
        if len(self.ids) > CACHE_WORDS:
            self.forget()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)


def frequent_words(docs: DataFrame, text_col: str, most: int) -> DataFrame:
    """The ``most`` frequent distinct words of all texts, ``word`` and ``n``."""
    words = F.regexp_extract_all(text_col, F.lit(f"(?U){PATTERN}"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.octet_length("word").between(1, LONGEST_FOLDED))
            .groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(most))


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", most: int = FREQUENT_WORDS,
           keep_text: bool = True) -> DataFrame:
    """Add ``ids`` (replaced if there), the token ids of the whole text; a null or empty text has none.

    ``ranks`` must hold every single byte.  Special tokens are ordinary text.
    """
    spark = docs.sparkSession
    words = frequent_words(docs, text_col, most).repartition(spark.sparkContext.defaultParallelism, "word")
    known = {r["word"]: r["ids"] for r in encoded_words(words, ranks).collect()}
    shared = spark.sparkContext.broadcast((known, ranks, Merges(ranks)))  # at most ``most`` words, and the vocabulary
    return with_text_result(docs, text_col, "ids", T.ArrayType(T.IntegerType()), lambda: Encoder(*shared.value), keep_text)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` (replaced if there): the pieces of the ids, concatenated.  Null ids give no bytes."""
    kept = encoded.drop("decoded")
    at = kept.columns.index(ids_col)
    by_id = {i: p for p, i in ranks.items()}
    shared = encoded.sparkSession.sparkContext.broadcast([by_id.get(i) for i in range(max(by_id) + 1)])
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches):
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = part.column(at)
                found = pieces.take(ids.flatten())
                if found.null_count:
                    raise ValueError("an id has no piece in the vocabulary")
                ends = np.cumsum([0, *pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_pylist()])
                texts = pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return kept.mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    ranks = read_ranks(rank_path)
    round_trip = decode(encode(docs.select("doc_id", "text"), ranks, keep_text=False), ranks)
    return round_trip.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; ``tokenizers`` defaults to the folder in TOKENIZER_DIR."""
    return token_digests(table(spark, folder, "documents"),
                         os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
