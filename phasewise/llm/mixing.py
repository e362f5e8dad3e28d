"""Mix sources by temperature, with DataFrame functions only.

A source with the share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``.  The exponent is found by bisection: it is the flattest mix
whose most repeated source stays within a repetition limit, or the mix of a
given entropy.  The weights become token budgets.  Each source is cut into
blocks of about a million tokens, and every pass over a source takes its blocks
in a new order, with the documents of a block in a new order too, until the
budget is spent.  Blocks also split a source that holds much of the collection.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phasewise.llm.frames import saved, table

BLOCK_TOKENS = 1_000_000
LEVELS = 4


def source_exponent(sources: DataFrame, repetition: float | None = None, entropy: float | None = None) -> float:
    """Bisect the exponent in [0, 1] for the column ``tokens`` of the sources.

    ``repetition``: least exponent at which no source is repeated more than
    this many times as often as the least repeated one.  ``entropy``: the
    exponent whose weights have this entropy in nats, or the nearest end.  One
    pass over the sources looks at all midpoints of four levels.
    """
    if (repetition is None) == (entropy is None):
        raise ValueError("give either repetition or entropy")
    low, high = 0.0, 1.0
    t = F.col("tokens").cast("double")
    for _ in range(8):
        step = (high - low) / 2**LEVELS
        middle = [low + step * k for k in range(1, 2**LEVELS)]
        spread = sources.where("tokens > 0").agg(*[
            (F.log(F.max(t) / F.min(t)) * (1 - a) if repetition is not None else
             F.log(F.sum(F.pow(t, F.lit(a)))) - a * F.sum(F.pow(t, F.lit(a)) * F.log(t)) / F.sum(F.pow(t, F.lit(a)))
             ).alias(f"m{k}") for k, a in enumerate(middle)]).first()
        limit = math.log(repetition) if repetition is not None else entropy
        above = sum(1 for v in spread if v is not None and v > limit)  # both measures fall as the exponent grows
        low, high = low + step * above, low + step * (above + 1)
    return high


def mix_sources(docs: DataFrame, repetition: float | None = None, entropy: float | None = None,
                budget: int | None = None, seed: int = 1) -> DataFrame:
    """Draw documents so that the tokens of each source follow its tempered weight.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  ``budget`` is the number
    of tokens to draw; by default it is as many as give every document at least
    once.  Returns one row for each time a document is drawn: ``doc_id``,
    ``source``, ``n_tokens``, ``weight`` of the source, ``epoch`` from 0,
    ``block`` and ``place``, by which rows are read in order.  A null source is
    a source of its own.  Texts without words cost nothing and come once in
    every whole epoch; a source of only such texts comes once.  A budget
    is overspent by less than one document a source.
    """
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
                              .cast("long").alias("n_tokens")), "mix-documents")
    sources = saved(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "mix-sources")
    exponent = source_exponent(sources, repetition, entropy)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    totals = sources.where("tokens > 0").agg(F.sum(power).alias("z"), F.max("tokens").alias("most")).first()
    z, most = totals["z"] or 1.0, totals["most"] or 1
    spend = budget if budget is not None else z * most ** (1 - exponent)
    weight = F.when(F.col("tokens") > 0, power / z).otherwise(0.0)
    # The small excess keeps a source that is due exactly once from losing its last document to rounding.
    passes = F.when(F.col("tokens") > 0, weight * spend / F.col("tokens") + 1e-9).otherwise(1.0)
    plan = sources.select(
        F.col("source").alias("of"), weight.alias("weight"), F.floor(passes).cast("int").alias("whole"),
        ((passes - F.floor(passes)) * F.col("tokens")).alias("rest"),
        F.ceil(F.greatest("tokens", F.lit(1)) / BLOCK_TOKENS).cast("int").alias("blocks"))

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "cut", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks").cast("int"))
    blocks = placed.groupBy("source", "cut", "whole").agg(F.sum("n_tokens").alias("size"))
    turn = F.xxhash64("cut", "whole", F.lit(seed))
    before = F.sum("size").over(Window.partitionBy("source").orderBy(turn, "cut")) - F.col("size")
    offsets = blocks.select(F.col("source").alias("of"), F.col("cut").alias("in"), before.alias("before"))
    inner = Window.partitionBy("source", "cut").orderBy(F.xxhash64("doc_id", "whole", F.lit(seed)), "doc_id")
    start = F.sum("n_tokens").over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    drawn = (placed.withColumn("start", start)
             .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("cut") == F.col("in")))
             .withColumn("times", F.col("whole") + (F.col("before") + F.col("start") < F.floor("rest")).cast("int"))
             .where("times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1))))
    return drawn.select(
        "doc_id", "source", "n_tokens", "weight", "epoch",
        F.xxhash64("cut", "epoch", F.lit(seed)).alias("block"), F.xxhash64("doc_id", "epoch", F.lit(seed)).alias("place"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with small sources repeated up to twice as often as the largest."""
    return mix_sources(table(spark, folder, "documents"), repetition=2.0)
