"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Every five-word shingle is hashed once.  The top bits of the hash name one of
256 bins, and each bin keeps its least hash.  An empty bin borrows the value of
a bin that its own fixed probe sequence reaches first, so like texts borrow
alike.  Of each value, hashed once more with the number of its bin, four bits are
kept as one hexadecimal digit.  Two fingerprints then agree by chance in a sixteenth
of the bins, which the estimate of the similarity takes off; the bin number makes
this hold also for short texts, where many bins borrow the same value.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
WIDTH = 5
PROBES = 8
SPACE = " \t\n\x0b\f\r"


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits for a text; a null text is empty, a text under five words is one shingle."""
    order = random.Random(8128)
    probes = [F.lit([order.randrange(BINS) for _ in range(BINS)]) for _ in range(PROBES)]

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BINS.bit_length() + 1).cast("int")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WIDTH, F.lit(0)))
        return F.sort_array(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)])))

    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))

    def digits(values: Column) -> Column:
        def borrowed(i: Column) -> Column:
            """For texts with few shingles: the filled bin that comes first in an order of bin ``i``'s own."""
            return F.array_min(F.transform(values, lambda x: F.struct(
                F.xxhash64(i, bin_of(x)).alias("order"), x.alias("value")))).value

        def digit(bins: Column):
            return lambda i: F.hex(F.xxhash64(
                F.coalesce(bins[i], *[bins[p[i]] for p in probes], borrowed(i)), i).bitwiseAND(F.lit(15)))

        bins = F.map_from_arrays(F.transform(values, bin_of), values)
        return _let(bins, lambda b: F.lower(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), digit(b)), "")))

    words = F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(SPACE)), r"\s+")
    return _let(words, lambda w: _let(hashes(w), lambda h: _let(least(h), digits)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, corrected for digits that agree by chance."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    return F.greatest(F.lit(0.0), (same / BINS - 1 / 16) / (1 - 1 / 16))
