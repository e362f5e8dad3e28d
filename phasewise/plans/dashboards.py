"""Dashboard refreshes and precomputed duration summaries.

A refresh runs several reports over the same tables, so the tables are
written once to the job's folder and every report reads them back: the
landed lines are parsed once per refresh, and the reports' lineage is short.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.operators import reports as R
from phasewise.operators.filters import DurationFilters, completed
from phasewise.operators.requests import answer_requests
from phasewise.plans.extract import JSON_OPTIONS


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back (cuts lineage, survives lost executors)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each result as JSON under ``out_dir/<name>`` and report row counts."""
    spark = next(iter(results.values())).sparkSession

    def run(name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{out_dir}/{name}"
        df.coalesce(1).write.options(**JSON_OPTIONS).json(path)
        return name, spark.read.schema(df.schema).options(**JSON_OPTIONS).json(path).count()

    # Independent reports run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        rows = [f.result() for f in [pool.submit(run, n, df) for n, df in results.items()]]
    return spark.createDataFrame(rows, "query_name string, rows bigint")


def overview_reports(studies: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven portfolio reports."""
    locations = tables["study_locations"]
    return {
        "summary_stats": R.summary_stats(studies),
        "status_breakdown": R.status_breakdown(studies),
        "studies_by_year": R.studies_by_year(studies),
        "sponsor_class": R.sponsor_class(studies),
        "top_conditions": R.top_conditions(tables["study_conditions"]),
        "top_countries": R.top_countries(locations),
        "fda_regulated": R.fda_regulated(studies),
        "intervention_types": R.intervention_types(tables["study_interventions"]),
        "recent_studies": R.recent_studies(studies),
        "enrollment_distribution": R.enrollment_distribution(studies),
        "countries_completed": R.countries_completed(studies, locations),
    }


def duration_reports(studies: DataFrame, locations: DataFrame,
                     filters: DurationFilters | None) -> dict[str, DataFrame]:
    """The five reports of the duration page for one filter set."""
    return {
        "duration_summary": R.duration_summary(studies, locations, filters),
        "duration_histogram": R.duration_histogram(studies, locations, filters),
        "duration_by_year": R.duration_by_year(studies, locations, filters),
        "duration_by_sponsor": R.duration_by_sponsor(studies, locations, filters),
        "duration_studies": R.duration_studies(studies, locations, filters),
    }


def _stats_with_empty(keys: DataFrame, on: list[str], stats: DataFrame) -> DataFrame:
    """Left-join statistics to every key; keys without rows get 0 and NULLs."""
    joined = keys.join(stats, [keys[c].eqNullSafe(stats[c]) for c in on], "left")
    return joined.select(
        *[keys[c] for c in on],
        *[c for c in keys.columns if c not in on],
        F.coalesce(stats["total_studies"], F.lit(0)).alias("total_studies"),
        "avg_duration_days", "median_duration_days", "min_duration_days", "max_duration_days",
    )


def duration_summary_by_country(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """``duration_summary`` with only ``country`` set, for every country choice.

    One aggregation grouped by country over (country, study) pairs of the
    completed population: a study with sites in several countries counts in
    each; the exact median keeps one counter per distinct duration.
    """
    labels = R.countries_completed(studies, locations).withColumnRenamed("label", "country")
    if "site_countries" in studies.columns:
        durations = completed(studies).select("start_end", F.explode("site_countries").alias("country"))
    else:
        pairs = locations.filter(F.col("country").isNotNull()).select("nct_id", "country").distinct()
        durations = completed(studies).select("nct_id", "start_end").join(pairs, "nct_id")
    stats = durations.groupBy("country").agg(*R.duration_stats(F.col("start_end")))
    return _stats_with_empty(labels, ["country"], stats).orderBy("country")


def filter_set() -> Column:
    """The filter columns of a request as one value; equal for requests that select the same studies."""
    multi = F.coalesce("multicountry", F.lit(False))
    return F.struct(
        F.col("year").cast("int").alias("year"), "healthy_volunteers",
        F.when(multi, "multi").when(F.col("country").isNotNull(), "country").otherwise("all").alias("geo"),
        F.when(~multi, F.col("country")).alias("country"))


def filter_set_keys(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Every filter set each completed study belongs to, one row each.

    A study matches the year filter unset or its completion year; the
    volunteers filter unset or its own flag; and the geography choice "all",
    "multi" when it has sites in several countries, or "country" for each of
    its site countries.  Joining ``filter_set`` with the requested filter sets
    replaces evaluating each filter set separately.
    """
    pop = completed(studies)
    if "site_countries" not in studies.columns:
        countries = (locations.filter(F.col("country").isNotNull()).groupBy("nct_id")
                     .agg(F.collect_set("country").alias("site_countries")))
        pop = pop.join(countries, "nct_id", "left")
    sites = F.coalesce("site_countries", F.array().cast("array<string>"))
    none = F.lit(None).cast("string")

    def choice(geo: str, country: Column) -> Column:
        return F.struct(F.lit(geo).alias("geo"), country.alias("country"))

    geography = F.concat(
        F.array(choice("all", none)),
        F.filter(F.array(choice("multi", none)), lambda g: F.size(sites) > 1),
        F.transform(sites, lambda c: choice("country", c)))
    years = F.array_distinct(F.array(F.lit(None).cast("int"), F.year("completion_date")))
    volunteers = F.array_distinct(F.array(F.lit(None).cast("boolean"), F.col("healthy_volunteers")))
    kept = ["nct_id", "start_end", F.year("completion_date").alias("completion_year"),
            F.coalesce("lead_sponsor_class", F.lit("UNKNOWN")).alias("sponsor_class")]
    return (pop.select(*kept, geography.alias("g"), years.alias("y"), volunteers.alias("v"))
            .withColumn("g", F.explode("g")).withColumn("y", F.explode("y")).withColumn("v", F.explode("v"))
            .select("nct_id", "start_end", "completion_year", "sponsor_class",
                    F.struct(F.col("y").alias("year"), F.col("v").alias("healthy_volunteers"), "g.geo", "g.country")
                    .alias("filter_set")))


def filter_set_counts(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Completed studies per filter set, duration, completion year and sponsor class.

    Counting comes first, so a set that holds every study sends no more rows to
    one task than there are different durations, years and classes.
    """
    return filter_set_keys(studies, locations).groupBy(
        "filter_set", "start_end", "completion_year", "sponsor_class").agg(F.count(F.lit(1)).alias("n"))


def requested_filter_sets(requests: DataFrame) -> DataFrame:
    """Distinct filter sets of answered ``duration_summary`` requests, with counts."""
    answered = answer_requests(requests).filter(
        (F.col("query_name") == "duration_summary") & (F.col("status_code") == 200))
    return answered.groupBy("year", "healthy_volunteers", "multicountry", "country") \
        .agg(F.count(F.lit(1)).alias("requests"))


def request_duration_summaries(requests: DataFrame, studies: DataFrame, locations: DataFrame) -> DataFrame:
    """``duration_summary`` for every distinct filter set users requested."""
    sets = requested_filter_sets(requests).withColumn("filter_set", filter_set())
    stats = (filter_set_counts(studies, locations).join(sets, "filter_set", "left_semi")
             .groupBy("filter_set").agg(*R.duration_stats(F.col("start_end"), F.col("n"))))
    return sets.join(stats, "filter_set", "left").select(
        "year", "healthy_volunteers", "multicountry", "country", "requests",
        F.coalesce("total_studies", F.lit(0)).alias("total_studies"),
        "avg_duration_days", "median_duration_days", "min_duration_days", "max_duration_days")
