"""Find stretches of words that repeat with a fixed period, and cut them to one period.

A run is a stretch of consecutive words that repeats every ``period`` words, is at
least four periods and six words long, and cannot be made longer.  ``period`` is the
smallest one that fits.

The search is seed and extend.  Words of a run agree with those one period later over
at least three periods, so they share k-grams of that length with the text one period
on.  Grams of 5 words find the periods up to 5; each further gram length finds those up
to itself, and is as long as the overlap that the next period guarantees (5, 18, 57, ...).
A gram no shorter than the period recurs in a run exactly one period later, so pairs of
consecutive occurrences are enough, and there are no more of them than words.  Each
pair is a point on the diagonal of its lag, from where the match is extended to both
sides; a table of the furthest word covered on each diagonal leaves out pairs that a
former extension has passed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from phasewise.llm.frames import with_text_result

MIN_WORDS = 6
MIN_PERIODS = 4
FIRST_GRAM = 5

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
RESULT = T.StructType([T.StructField("n_words", T.LongType(), False),
                       T.StructField("runs", T.ArrayType(RUN, False), False),
                       T.StructField("collapsed", T.StringType(), False)])

# An odd multiplier and its inverse, modulo 2 ** 64, for the hashes of grams.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k words from each position on."""
    mixed = words.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(mixed * _powers(_STEP, len(words)), out=sums[1:])
    return (sums[k:] - sums[:-k]) * _powers(_BACK, len(words))[:len(words) - k + 1]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays of the same length are equal."""
    at, size = 0, 32
    while at < len(left):
        differ = np.flatnonzero(left[at:at + size] != right[at:at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, size * 2
    return len(left)


def _runs_up_to(words: np.ndarray, k: int, shorter: int) -> list[tuple[int, int, int]]:
    """The runs with periods above ``shorter`` and up to ``k``, found by grams of k words."""
    if len(words) < k + shorter + 1:
        return []
    hashes = _gram_hashes(words, k)
    order = np.argsort(hashes, kind="stable")
    lags = np.diff(order)
    seeds = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (lags > shorter) & (lags <= k))
    found, covered = [], {}
    at, lags = order[seeds], lags[seeds]
    by_place = np.argsort(at, kind="stable")
    for i, lag in zip(at[by_place].tolist(), lags[by_place].tolist()):
        if i < covered.get(lag, 0):
            continue
        start = i - _agreeing(words[:i][::-1], words[lag:i + lag][::-1])
        end = i + _agreeing(words[i:len(words) - lag], words[i + lag:])
        covered[lag] = max(end, i + 1)
        length = end - start + lag
        if length >= max(MIN_WORDS, MIN_PERIODS * lag):
            found.append((start, length, lag))
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each list of words, by start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    codes = pa.array([w for text in texts for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
    pieces = dict(enumerate(np.split(codes, np.cumsum([len(t) for t in texts])[:-1]))) if texts else {}
    shorter, k = 0, FIRST_GRAM
    while True:
        least = max(MIN_WORDS, MIN_PERIODS * (shorter + 1))
        pieces = {t: words for t, words in pieces.items() if len(words) >= least}
        if not pieces:
            return [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]
        # All texts in one array, each followed by a word that occurs nowhere else.
        ends = np.cumsum([len(words) + 1 for words in pieces.values()])
        joined = np.concatenate([part for n, words in enumerate(pieces.values()) for part in (words, [-1 - n])])
        owners = list(pieces)
        for start, length, period in _runs_up_to(joined.astype(np.int64), k, shorter):
            n = int(np.searchsorted(ends, start, side="right"))
            runs[owners[n]].append((start - (int(ends[n - 1]) if n else 0), length, period))
        shorter, k = k, (MIN_PERIODS - 1) * (k + 1)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def _make_worker():
    def work(texts: list[str]) -> list[dict]:
        # Splitting bytes without a separator splits at exactly the ASCII white space.
        words = [text.encode().split() for text in texts]
        return [{"n_words": len(w), "collapsed": collapse(w, runs),
                 "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs]}
                for w, runs in zip(words, find_runs(words))]

    return work


def periodic_runs(docs: DataFrame, text_col: str = "text", name: str = "periodic",
                  keep_text: bool = False) -> DataFrame:
    """Add ``name``: the number of words, the runs, and the text with its runs cut to one period.

    Words are separated by ASCII white space and numbered from 0; ``runs`` lists
    ``start``, ``length`` and ``period`` by start, then period.  Whole texts are
    searched, however long.  A null text counts as empty and has no run; an empty table
    gives an empty one.  Rows given twice are both kept, and so are other columns,
    except one already called ``name``.
    """
    return with_text_result(docs, text_col, name, RESULT, _make_worker, keep_text)
