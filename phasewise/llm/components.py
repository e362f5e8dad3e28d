"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.llm.frames import saved


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` with ``m``, the least node among ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u"), F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the edges ``u``, ``v``.

    Alternates two star operations until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the least node it knows.  The
    number of edges never grows, and the rounds grow with the logarithm of the
    largest component.  Null ends, loops and repeated edges have no effect.
    """
    def canonical(df: DataFrame) -> DataFrame:
        return df.where("u is not null and v is not null and u <> v").select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    current, before = saved(canonical(edges), "component-edges"), None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = canonical(_with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        small = _with_least(large)
        current = saved(canonical(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                                  .unionByName(small.select("u", F.col("m").alias("v")))), "component-edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
