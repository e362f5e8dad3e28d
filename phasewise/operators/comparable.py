"""The completed studies most like each study, by the subject headings they share.

The similarity of two studies is the number of headings both have, divided by
the number that at least one has.  A heading that a third of all studies have
would pair them all, so pairs are never listed.  Instead every combination of
headings keeps only its best completed studies: those with the fewest other
headings, then the preferred ones.  Whatever a study shares with another is one
of its own combinations, and nothing behind the best of that combination can be
more similar, so looking up all combinations of a study finds its exact nearest.

Studies with equal headings are looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Studies with more headings than this have too many combinations; they are compared heading by heading.
MOST_COMBINED = 8


def study_headings(conditions: DataFrame, interventions: DataFrame) -> DataFrame:
    """``nct_id`` and its sorted distinct direct ``headings``; conditions and interventions never equal each other."""
    def direct(terms: DataFrame, kind: str) -> DataFrame:
        return terms.filter(~F.col("is_ancestor") & F.col("term").isNotNull()).select(
            "nct_id", F.concat(F.lit(kind), "term").alias("heading"))

    return direct(conditions, "c:").unionByName(direct(interventions, "i:")).groupBy("nct_id").agg(
        F.sort_array(F.collect_set("heading")).alias("headings"))


def _combinations(headings: str):
    """Every non-empty combination of a sorted array of headings."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(headings, none, lambda found, h: F.concat(found, F.transform(found, lambda c: F.array_append(c, h))))
    return F.filter(every, lambda c: F.size(c) > 0)


def comparable_studies(headings: DataFrame, completed: DataFrame, k: int = 10, most_combined: int = MOST_COMBINED) -> DataFrame:
    """For each study its ``k`` most similar completed studies, itself left out.

    ``headings`` comes from ``study_headings``; ``completed`` holds ``nct_id``,
    ``completion_date`` and ``start_end``.  Ties go to the later completion,
    then to the smaller id.  A study that shares no heading with a completed
    one has no rows.  Studies of more than ``most_combined`` headings meet all
    completed studies they share a heading with, so their cost grows with the
    use of their headings.
    """
    preferred = [F.desc("completion_date"), F.col("comparable_id")]
    keep = k + 1  # one of the nearest may be the study itself

    def best(df: DataFrame, by: str, *order) -> DataFrame:
        # Spark applies this limit before the shuffle too, so a hot key sends few rows from each task.
        ranked = df.withColumn("n", F.row_number().over(Window.partitionBy(by).orderBy(*order, *preferred)))
        return ranked.filter(F.col("n") <= keep).drop("n")

    own = ["comparable_id", "completion_date", "duration_days", "size"]
    pool = best(headings.join(completed.select("nct_id", "completion_date", F.col("start_end").alias("duration_days")), "nct_id")
                .withColumnRenamed("nct_id", "comparable_id"), "headings").withColumn("size", F.size("headings"))
    asked = headings.select("headings").distinct()
    few_asked, few = F.size("headings") <= most_combined, F.col("size") <= most_combined

    index = best(pool.filter(few).select(*own, F.explode(_combinations("headings")).alias("shared")), "shared", "size")
    combined = asked.filter(few_asked).select("headings", F.explode(_combinations("headings")).alias("shared")).join(
        index, "shared").groupBy("headings", *own).agg(F.max(F.size("shared")).alias("common"))

    def one_by_one(asked: DataFrame, pool: DataFrame) -> DataFrame:
        return (asked.select("headings", F.explode("headings").alias("heading"))
                .join(pool.select(*own, F.explode("headings").alias("heading")), "heading")
                .groupBy("headings", *own).agg(F.count(F.lit(1)).cast("int").alias("common")))

    found = (combined.unionByName(one_by_one(asked.filter(~few_asked), pool))
             .unionByName(one_by_one(asked.filter(few_asked), pool.filter(~few)))
             .withColumn("similarity", F.col("common") / (F.size("headings") + F.col("size") - F.col("common"))))
    place = F.struct((-F.col("similarity")).alias("far"), (-F.unix_date("completion_date")).alias("age"),
                     "comparable_id", "similarity", "duration_days")
    nearest = best(found, "headings", F.desc("similarity")).groupBy("headings").agg(
        F.sort_array(F.collect_list(place)).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda s: s["comparable_id"] != F.col("nct_id")), 1, k)
    return headings.join(nearest, "headings").select("nct_id", F.posexplode(others).alias("at", "s")).select(
        "nct_id", (F.col("at") + 1).alias("place"), "s.comparable_id", "s.similarity", "s.duration_days")
