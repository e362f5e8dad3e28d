"""Findings that need more than the current row of a study or a single table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.text import UNICODE_WHITESPACE, strip_text

TRACKED = ["overall_status", "completion_date", "enrollment_count"]


def site_rankings(locations: DataFrame) -> DataFrame:
    """Every site (facility, city and country) with its studies and its rank by them.

    The rank comes from a running total over the few distinct counts, so the
    sites themselves are never sorted in one task.
    """
    sites = (locations.filter(F.col("facility").isNotNull()).groupBy("facility", "city", "country")
             .agg(F.count_distinct("nct_id").alias("studies")))
    larger = Window.orderBy(F.desc("studies")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sites.groupBy("studies").agg(F.count(F.lit(1)).alias("sites")).select(
        "studies", (F.coalesce(F.sum("sites").over(larger), F.lit(0)) + 1).alias("site_rank"))
    return sites.join(ranks, "studies").select("facility", "city", "country", "studies", "site_rank")


def treatments_by_condition(completed: DataFrame, conditions: DataFrame, interventions: DataFrame) -> DataFrame:
    """Pairs of direct condition and intervention headings that share a study.

    ``completed`` holds ``nct_id`` and ``start_end`` of the completed studies;
    their exact median duration is NULL for pairs without any.
    """
    def direct(terms: DataFrame, name: str) -> DataFrame:
        return terms.filter(~F.col("is_ancestor") & F.col("term").isNotNull()).groupBy("nct_id").agg(
            F.collect_set("term").alias(name))

    both = direct(conditions, "condition_term").join(direct(interventions, "intervention_term"), "nct_id")
    pairs = (both.join(completed.select("nct_id", "start_end"), "nct_id", "left")
             .withColumn("condition_term", F.explode("condition_term"))
             .withColumn("intervention_term", F.explode("intervention_term")))
    return pairs.groupBy("condition_term", "intervention_term").agg(
        F.count(F.lit(1)).alias("studies"), F.count("start_end").alias("completed_studies"),
        F.median("start_end").alias("median_duration_days"))


def study_history(versions: DataFrame) -> DataFrame:
    """Spans in which a study's tracked values stayed the same from file to file.

    ``versions`` holds every valid record: ``nct_id``, ``source_key``,
    ``line_no``, ``last_update_post_date``, ``line_hash`` and the tracked
    columns.  The record that wins within a file is its version of the study;
    all steps share one partitioning by study.
    """
    in_file = Window.partitionBy("nct_id").orderBy(
        "source_key", F.col("last_update_post_date").desc_nulls_last(), F.desc("line_hash"), F.desc("line_no"))
    in_time = Window.partitionBy("nct_id").orderBy("source_key")
    winners = versions.withColumn("before", F.lag("source_key").over(in_file)).filter(
        ~F.col("source_key").eqNullSafe(F.col("before")))
    values = F.struct(*TRACKED)
    starts = winners.withColumn("values_before", F.lag(values).over(in_time)).filter(
        F.col("values_before").isNull() | ~values.eqNullSafe(F.col("values_before")))
    return starts.select(
        "nct_id", F.row_number().over(in_time).alias("version_no"), F.col("source_key").alias("from_key"),
        F.lead("source_key").over(in_time).alias("to_key"), *TRACKED)


def rows_per_study(studies: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Each study with the number of its rows in every child table, a column of the table's name."""
    counts = [df.groupBy("nct_id").agg(F.count("*").alias("n")).withColumn("of", F.lit(name))
              for name, df in children.items()]
    rows = reduce(DataFrame.unionByName, counts).groupBy("nct_id").agg(
        *[F.sum(F.when(F.col("of") == name, F.col("n"))).alias(name) for name in children])
    return studies.join(rows, "nct_id", "left").select(
        *studies.columns, *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in children])


FIRST_MONTH, LAST_MONTH = "1990-01-01", "2030-12-01"


def running_studies(studies: DataFrame, sites: DataFrame) -> DataFrame:
    """Studies running in each month from 1990 to 2030, per country and in total (NULL country).

    A study runs from the month it starts to the month it completes.  Starts and completions
    are counted per month first; a running total over the months of a country gives the rest.
    """
    months = [F.trunc(c, "month").alias(c) for c in ("start_date", "completion_date")]
    counted = studies.filter((F.col("start_end") >= 0) & ~F.col("overall_status").eqNullSafe(F.lit("WITHDRAWN")))
    if "site_countries" in studies.columns:
        in_country = counted.select(F.explode("site_countries").alias("country"), *months)
    else:
        pairs = sites.filter(F.col("country").isNotNull()).select("nct_id", "country").distinct()
        in_country = counted.join(pairs, "nct_id").select("country", *months)
    spans = counted.select(F.lit(None).cast("string").alias("country"), *months).unionByName(in_country)
    first, last = F.lit(FIRST_MONTH).cast("date"), F.lit(LAST_MONTH).cast("date")

    def events(column: str, name: str) -> DataFrame:
        # What lies before the first month counts there, in a column of its own.
        month = F.greatest(F.col(column), first)
        early = F.count_if(F.col(column) < first)
        return spans.groupBy("country", month.alias("month")).agg(
            early.alias(f"early_{name}"), (F.count(F.lit(1)) - early).alias(name))

    def filled(df: DataFrame) -> DataFrame:
        names = ["starting", "ending", "early_starting", "early_ending"]
        return df.select("country", "month", *[F.col(c) if c in df.columns else F.lit(0).alias(c) for c in names])

    every_month = spans.select("country").distinct().select("country", F.explode(
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    per_month = (filled(every_month).unionByName(filled(events("start_date", "starting")))
                 .unionByName(filled(events("completion_date", "ending")))
                 .filter(F.col("month") <= last).groupBy("country", "month")
                 .agg(*[F.sum(c).alias(c) for c in ("starting", "ending", "early_starting", "early_ending")]))
    so_far = Window.partitionBy("country").orderBy("month")
    begun = F.sum(F.col("starting") + F.col("early_starting")).over(so_far)
    over = F.sum(F.col("ending") + F.col("early_ending")).over(so_far) - F.col("ending")
    return per_month.select("country", "month", (begun - over).alias("studies"), "starting", "ending").filter("studies > 0")


def spelling_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of a field that differ only in case or white space, with the spelling most studies use.

    ``tables`` maps each field to a table that has it beside ``nct_id``.
    """
    plain = F.lower(F.regexp_replace(strip_text(F.col("value")), f"[{UNICODE_WHITESPACE}]+", " "))
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("field"), F.col(name).alias("value"), "nct_id") for name, df in tables.items()
    ]).filter("value IS NOT NULL").withColumn("plain", plain)
    per_value = values.groupBy("field", "plain", "value").agg(F.count_distinct("nct_id").alias("studies"))
    best = F.min(F.struct((-F.col("studies")).alias("studies"), F.length("value").alias("length"), F.col("value").alias("value")))
    groups = per_value.groupBy("field", "plain").agg(F.count(F.lit(1)).alias("spellings"), best["value"].alias("preferred")) \
        .filter("spellings > 1").drop("spellings")
    sizes = values.join(groups, ["field", "plain"], "left_semi").groupBy("field", "plain").agg(
        F.count_distinct("nct_id").alias("group_studies"))
    return per_value.join(groups, ["field", "plain"]).join(sizes, ["field", "plain"]).select(
        "field", "value", "studies", "preferred", "group_studies")
