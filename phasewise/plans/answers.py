"""Full answers to every distinct request of the dashboards, one row per cell.

The duration queries are not run once per filter set.  Each completed study carries the
filter sets it belongs to, and studies are counted per filter set, duration, completion
year and sponsor class before anything else: a set that holds every study, such as the one
without filters, is then no larger than the number of different durations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.operators import reports as R
from phasewise.operators.filters import country_counts
from phasewise.operators.requests import STATIC_QUERIES, answer_requests
from phasewise.plans.dashboards import filter_set, filter_set_counts, filter_set_keys, overview_reports

FILTERS = ["year", "healthy_volunteers", "multicountry", "country"]
CELL = ["query_name", *FILTERS, "row_no", "column_name", "value"]

_BY_VALUE = [F.desc, "value"], [F.asc_nulls_last, "label"]
_BY_LABEL = ([F.asc, "label"],)

# The order of the rows of each portfolio report.
_STATIC_ORDER = {
    "summary_stats": (), "studies_by_year": ([F.asc, "year"],), "countries_completed": _BY_LABEL,
    "recent_studies": ([F.desc, "start_date"], [F.asc, "nct_id"]),
}


def requested_answers(requests: DataFrame) -> DataFrame:
    """The distinct known queries and filter sets that were answered, with the filter set also as ``filter_set``."""
    return (answer_requests(requests).filter("status_code = 200 AND NOT unknown_query")
            .select("query_name", *FILTERS).distinct().withColumn("filter_set", filter_set()))


def _cells(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per cell; NULL cells too."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    kept = [c for c in rows.columns if c not in columns]
    return rows.select(*kept, F.inline(cells))


def _static_answers(names: DataFrame, studies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The portfolio reports that ``names`` lists; each has few rows, so one task may number them."""
    parts = []
    for name, report in overview_reports(studies, tables).items():
        if name == "enrollment_distribution":
            order = [F.array_position(F.lit([label for label, _ in R.ENROLLMENT_BUCKETS]), F.col("label"))]
        else:
            order = [how(column) for how, column in _STATIC_ORDER.get(name, _BY_VALUE)]
        numbered = report.withColumn("row_no", F.row_number().over(Window.orderBy(*(order or [F.lit(1)]))))
        parts.append(_cells(numbered.withColumn("query_name", F.lit(name)), report.columns))
    answers = reduce(DataFrame.unionByName, [p.select("query_name", "row_no", "column_name", "value") for p in parts])
    return answers.join(names, "query_name")


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    return rows.withColumn("row_no", F.row_number().over(Window.partitionBy("filter_set").orderBy(*order)))


def _longest_studies(wanted: DataFrame, studies: DataFrame, locations: DataFrame, k: int = 100) -> DataFrame:
    keys = filter_set_keys(studies, locations).join(wanted, "filter_set", "left_semi")
    top = _numbered(keys, F.desc("start_end"), F.asc("nct_id")).filter(F.col("row_no") <= k) \
        .select("filter_set", "row_no", "nct_id")
    listed = top.select("nct_id").distinct()
    shown = studies.join(listed, "nct_id", "left_semi")
    counts = country_counts(shown, locations.join(listed, "nct_id", "left_semi"))
    return top.join(R.study_durations(shown.join(counts, "nct_id", "left")), "nct_id")


def dashboard_answers(requests: DataFrame, studies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every cell of the answer to each distinct request, as text.

    ``row_no`` numbers the rows of an answer in the order of its report.  A duration summary
    has one row even where no study passes the filters; other answers may have none.
    """
    wanted = requested_answers(requests)
    locations = tables["study_locations"]
    counts = filter_set_counts(studies, locations)
    days, n = F.col("start_end"), F.col("n")

    def sets(query: str) -> DataFrame:
        return wanted.filter(F.col("query_name") == query).select("filter_set")

    def grouped(query: str, *by: Column) -> DataFrame:
        return counts.join(sets(query), "filter_set").groupBy("filter_set", *by)

    lo, hi = R.YEAR_RANGE
    summary = sets("duration_summary").join(
        counts.groupBy("filter_set").agg(*R.duration_stats(days, n)), "filter_set", "left") \
        .withColumn("total_studies", F.coalesce("total_studies", F.lit(0))).withColumn("row_no", F.lit(1))
    histogram = grouped("duration_histogram", R.duration_bucket(days).alias("bucket")).agg(
        F.sum(n).alias("count"), F.min(days).alias("sort_key"))
    by_year = grouped("duration_by_year", F.col("completion_year").alias("year")).agg(
        F.sum(n).alias("studies"), R.rounded_mean(days, n).alias("avg_duration_days")) \
        .filter(F.col("year").between(lo, hi))
    by_sponsor = grouped("duration_by_sponsor", "sponsor_class").agg(
        F.sum(n).alias("studies"), R.rounded_mean(days, n).alias("avg_duration_days"))
    answers = {
        "duration_summary": summary,
        "duration_histogram": _numbered(histogram, F.asc("sort_key")),
        "duration_by_year": _numbered(by_year, F.asc("year")),
        "duration_by_sponsor": _numbered(by_sponsor, F.desc("avg_duration_days"), F.asc("sponsor_class")),
        "duration_studies": _longest_studies(sets("duration_studies"), studies, locations),
    }
    cells = []
    for name, rows in answers.items():
        columns = [c for c in rows.columns if c not in ("filter_set", "row_no")]
        cells.append(_cells(rows, columns).select(
            F.lit(name).alias("query_name"), F.col("filter_set.year").alias("year"),
            F.col("filter_set.healthy_volunteers").alias("healthy_volunteers"),
            (F.col("filter_set.geo") == "multi").alias("multicountry"), F.col("filter_set.country").alias("country"),
            "row_no", "column_name", "value"))
    static = _static_answers(wanted.filter(F.col("query_name").isin(STATIC_QUERIES)).drop("filter_set"), studies, tables)
    return reduce(DataFrame.unionByName, cells, static.select(*CELL))
