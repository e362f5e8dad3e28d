"""Portfolio and duration reports over the warehouse tables.

Every report is one aggregation plan: partial aggregation runs before the
shuffle, so a label holding a large share of the rows (a common sponsor
class or country) costs one partial row per task, not a hot reducer.
Ties at a limit break by label or id in binary order so results are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.operators.filters import DurationFilters, country_counts, duration_population
from phasewise.operators.versions import CURRENT_STUDIES_SQL

STATUS_COUNTS = [
    ("completed", "COMPLETED"),
    ("recruiting", "RECRUITING"),
    ("active_not_recruiting", "ACTIVE_NOT_RECRUITING"),
    ("not_yet_recruiting", "NOT_YET_RECRUITING"),
    ("terminated", "TERMINATED"),
]
FLAG_COUNTS = [
    ("fda_regulated_drug", "is_fda_regulated_drug"),
    ("has_results", "has_results"),
    ("healthy_volunteers", "healthy_volunteers"),
]

# Enrollment buckets: (label, lower bound inclusive); the first is unbounded below.
ENROLLMENT_BUCKETS = [("< 10", None), ("10-49", 10), ("50-99", 50), ("100-249", 100),
                      ("250-499", 250), ("500-999", 500), ("1000+", 1000)]

# Duration buckets in days: (label, upper bound exclusive); the last is unbounded.
DURATION_BUCKETS = [("< 6 mo", 180), ("6-12 mo", 365), ("1-2 yr", 730), ("2-3 yr", 1095),
                    ("3-5 yr", 1825), ("5+ yr", None)]

YEAR_RANGE = (1990, 2030)


def rounded_mean(values: Column, times: Column | None = None) -> Column:
    """Mean of whole numbers rounded half away from zero, in exact integer
    arithmetic (1096.5 gives 1097); NULL over no values.  ``times`` says how
    often each value counts."""
    total = F.sum(values.cast("long") if times is None else values.cast("long") * times)
    n = F.count(values) if times is None else F.sum(times)
    half_up = F.floor((F.abs(total) * 2 + n) / (n * 2))
    return F.when(n > 0, (F.signum(total) * half_up).cast("long"))


def _bucket(value: Column, buckets, lower_bounds: bool) -> Column:
    expr = None
    if lower_bounds:
        for label, low in reversed(buckets):
            cond = F.lit(True) if low is None else value >= low
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr
    for label, high in buckets:
        cond = F.lit(True) if high is None else value < high
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _counts(df: DataFrame, label: Column) -> DataFrame:
    return df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("value"))


# -- portfolio reports over all current studies ---------------------------

def summary_stats(studies: DataFrame) -> DataFrame:
    cols = [F.count(F.lit(1)).alias("total_studies")]
    cols += [F.sum(F.when(F.col("overall_status") == s, 1).otherwise(0)).cast("bigint").alias(n)
             for n, s in STATUS_COUNTS]
    cols += [F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint").alias(n) for n, c in FLAG_COUNTS]
    return studies.agg(*cols)


def status_breakdown(studies: DataFrame) -> DataFrame:
    return _counts(studies, F.col("overall_status")).orderBy(F.desc("value"), F.asc_nulls_first("label"))


def studies_by_year(studies: DataFrame) -> DataFrame:
    lo, hi = YEAR_RANGE
    in_range = F.col("start_date").between(F.lit(f"{lo}-01-01").cast("date"),
                                           F.lit(f"{hi}-12-31").cast("date"))
    return (
        studies.filter(in_range)
        .groupBy(F.year("start_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("year")
    )


def _unknown_after_grouping(df: DataFrame, column: str) -> DataFrame:
    """Group by the raw value (NULL is its own group), then show NULL as UNKNOWN."""
    grouped = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("value"))
    return grouped.select(F.coalesce(F.col("raw"), F.lit("UNKNOWN")).alias("label"), "value",
                          "raw").orderBy(F.desc("value"), F.asc("label"), F.asc_nulls_last("raw")) \
        .drop("raw")


def sponsor_class(studies: DataFrame) -> DataFrame:
    return _unknown_after_grouping(studies, "lead_sponsor_class")


def intervention_types(interventions: DataFrame) -> DataFrame:
    return _unknown_after_grouping(interventions, "intervention_type")


def fda_regulated(studies: DataFrame) -> DataFrame:
    flag = F.col("is_fda_regulated_drug")
    label = F.when(flag, F.lit("FDA Regulated")).otherwise(F.lit("Not FDA Regulated"))
    return _counts(studies.filter(flag.isNotNull()), label).orderBy(F.desc("value"), "label")


def enrollment_distribution(studies: DataFrame) -> DataFrame:
    e = F.col("enrollment_count")
    return (
        studies.filter(e.isNotNull())
        .groupBy(_bucket(e, ENROLLMENT_BUCKETS, lower_bounds=True).alias("label"))
        .agg(F.count(F.lit(1)).alias("value"), F.min(e).alias("smallest"))
        .orderBy("smallest")
        .drop("smallest")
    )


def top_conditions(conditions: DataFrame, k: int = 15) -> DataFrame:
    return _counts(conditions, F.col("condition_name")).orderBy(F.desc("value"), "label").limit(k)


def top_countries(locations: DataFrame, k: int = 15) -> DataFrame:
    return (
        locations.filter(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("label"))
        .agg(F.count_distinct("nct_id").alias("value"))
        .orderBy(F.desc("value"), "label")
        .limit(k)
    )


def recent_studies(studies: DataFrame, k: int = 25) -> DataFrame:
    return (
        studies.filter(F.col("start_date").isNotNull())
        .orderBy(F.desc("start_date"), "nct_id")
        .limit(k)
        .select("nct_id", "brief_title", "overall_status",
                F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
                "lead_sponsor_name", "lead_sponsor_class", "enrollment_count")
        .orderBy(F.desc("start_date"), "nct_id")
    )


def countries_completed(studies: DataFrame, locations: DataFrame) -> DataFrame:
    if "site_countries" in studies.columns:
        return (
            studies.filter(F.col("overall_status") == "COMPLETED")
            .select(F.explode("site_countries").alias("label"))
            .distinct()
            .orderBy("label")
        )
    done = studies.filter(F.col("overall_status") == "COMPLETED").select("nct_id")
    return (
        locations.filter(F.col("country").isNotNull())
        .join(done, "nct_id", "left_semi")
        .select(F.col("country").alias("label"))
        .distinct()
        .orderBy("label")
    )


# -- duration reports over the filtered completed population --------------

def duration_bucket(days: Column) -> Column:
    return _bucket(days, DURATION_BUCKETS, lower_bounds=False)


def duration_stats(durations: Column, times: Column | None = None) -> list[Column]:
    return [
        (F.count(durations) if times is None else F.sum(times)).alias("total_studies"),
        rounded_mean(durations, times).alias("avg_duration_days"),
        F.percentile(durations, 0.5, 1 if times is None else times).alias("median_duration_days"),
        F.min(durations).alias("min_duration_days"),
        F.max(durations).alias("max_duration_days"),
    ]


def duration_summary(studies: DataFrame, locations: DataFrame,
                     filters: DurationFilters | None = None) -> DataFrame:
    pop = duration_population(studies, locations, filters)
    return pop.agg(*duration_stats(F.col("start_end")))


def duration_histogram(studies: DataFrame, locations: DataFrame,
                       filters: DurationFilters | None = None) -> DataFrame:
    pop = duration_population(studies, locations, filters)
    d = F.col("start_end")
    return (
        pop.groupBy(duration_bucket(d).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"), F.min(d).alias("sort_key"))
        .orderBy("sort_key")
    )


def duration_by_year(studies: DataFrame, locations: DataFrame,
                     filters: DurationFilters | None = None) -> DataFrame:
    lo, hi = YEAR_RANGE
    pop = duration_population(studies, locations, filters).filter(
        F.col("completion_date").between(F.lit(f"{lo}-01-01").cast("date"),
                                         F.lit(f"{hi}-12-31").cast("date")))
    return (
        pop.groupBy(F.year("completion_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("studies"), rounded_mean(F.col("start_end")).alias("avg_duration_days"))
        .orderBy("year")
    )


def duration_by_sponsor(studies: DataFrame, locations: DataFrame,
                        filters: DurationFilters | None = None) -> DataFrame:
    pop = duration_population(studies, locations, filters)
    return (
        pop.groupBy(F.coalesce(F.col("lead_sponsor_class"), F.lit("UNKNOWN")).alias("sponsor_class"))
        .agg(F.count(F.lit(1)).alias("studies"), rounded_mean(F.col("start_end")).alias("avg_duration_days"))
        .orderBy(F.desc("avg_duration_days"), "sponsor_class")
    )


def study_durations(counted: DataFrame) -> DataFrame:
    """The columns that the dashboard lists of a study; ``counted`` has its ``num_countries``."""
    return counted.select(
        "nct_id", "brief_title",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("completion_date", "yyyy-MM-dd").alias("completion_date"),
        F.col("start_end").alias("duration_days"),
        "lead_sponsor_name", "lead_sponsor_class", "enrollment_count", "healthy_volunteers",
        F.coalesce(F.col("num_countries"), F.lit(0)).cast("bigint").alias("num_countries"),
    )


def duration_studies(studies: DataFrame, locations: DataFrame,
                     filters: DurationFilters | None = None, k: int = 100) -> DataFrame:
    pop = duration_population(studies, locations, filters)
    longest = pop.orderBy(F.desc("start_end"), "nct_id").limit(k)
    if "site_countries" in studies.columns:
        counted = longest.withColumn("num_countries", F.size("site_countries"))
    else:
        counts = country_counts(longest, locations.join(longest.select("nct_id"), "nct_id", "left_semi"))
        counted = longest.join(counts, "nct_id", "left")
    return study_durations(counted).orderBy(F.desc("duration_days"), "nct_id")


def duration_share_of_max(studies: DataFrame, locations: DataFrame,
                          filters: DurationFilters | None = None) -> DataFrame:
    """Every population study's duration as a whole percentage of the longest.

    The maximum is a scalar subquery, evaluated once and inlined as a literal.
    The percentage is rounded half away from zero in integer arithmetic.
    """
    pop = duration_population(studies, locations, filters)
    longest = pop.agg(F.max("start_end")).scalar()
    d = F.col("start_end").cast("long")
    pct = F.when(longest > 0, F.floor((d * 200 + longest) / (longest * 2))).otherwise(F.lit(0))
    return pop.select("nct_id", F.col("start_end").alias("duration_days"),
                      pct.cast("bigint").alias("pct_of_max"))


def sponsor_portfolio(studies: DataFrame) -> DataFrame:
    """Per lead sponsor name: studies, completed studies, and the exact median
    duration of its completed studies with a known, non-negative duration.
    Largest portfolios first."""
    done = (F.col("overall_status") == "COMPLETED") & (F.col("start_end") >= 0)
    return (
        studies.filter(F.col("lead_sponsor_name").isNotNull())
        .groupBy(F.col("lead_sponsor_name").alias("sponsor"))
        .agg(
            F.count(F.lit(1)).alias("studies"),
            F.count_if(F.col("overall_status") == "COMPLETED").alias("completed"),
            F.percentile(F.when(done, F.col("start_end")), 0.5).alias("median_duration_days"),
        )
        .orderBy(F.desc("studies"), "sponsor")
    )


STATUS_BREAKDOWN_SQL = f"""
WITH {CURRENT_STUDIES_SQL}
SELECT overall_status AS label, count(*) AS value FROM studies GROUP BY overall_status
ORDER BY value DESC, label NULLS FIRST
"""


SPONSOR_CLASS_SQL = f"""
WITH {CURRENT_STUDIES_SQL}
SELECT coalesce(lead_sponsor_class, 'UNKNOWN') AS label, count(*) AS value
FROM studies GROUP BY lead_sponsor_class ORDER BY value DESC, label
"""


DURATION_SUMMARY_SQL = f"""
WITH {CURRENT_STUDIES_SQL}
SELECT count(*) AS total_studies, CAST(round(avg(start_end)) AS BIGINT) AS avg_duration_days,
       quantile_cont(start_end, 0.5) AS median_duration_days,
       min(start_end) AS min_duration_days, max(start_end) AS max_duration_days
FROM studies WHERE overall_status = 'COMPLETED' AND start_end IS NOT NULL AND start_end >= 0
"""


DURATION_BY_SPONSOR_SQL = f"""
WITH {CURRENT_STUDIES_SQL}
SELECT coalesce(lead_sponsor_class, 'UNKNOWN') AS sponsor_class, count(*) AS studies,
       CAST(round(avg(start_end)) AS BIGINT) AS avg_duration_days
FROM studies WHERE overall_status = 'COMPLETED' AND start_end IS NOT NULL AND start_end >= 0
GROUP BY 1 ORDER BY avg_duration_days DESC, sponsor_class
"""
