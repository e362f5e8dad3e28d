"""The completed-study population of the duration reports and its filters.

Filters combine with AND.  Unset filters add nothing to the plan, and the
year filter is a date range so that it can reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.operators.versions import CURRENT_STUDIES_SQL


@dataclass(frozen=True)
class DurationFilters:
    """Dashboard filter set.

    ``year`` 0 or None means every completion year.  ``healthy_volunteers``
    None means unset; studies whose flag is NULL match neither True nor
    False.  ``multicountry`` keeps studies with sites in more than one known
    country and then ignores ``country``; otherwise a non-empty ``country``
    keeps studies with a site there (exact match).
    """

    year: int | None = None
    healthy_volunteers: bool | None = None
    multicountry: bool = False
    country: str | None = None


def completed(studies: DataFrame) -> DataFrame:
    """Studies with status exactly COMPLETED and a known, non-negative duration."""
    return studies.filter(
        (F.col("overall_status") == "COMPLETED")
        & F.col("start_end").isNotNull()
        & (F.col("start_end") >= 0)
    )


def completion_in_year(population: DataFrame, year: int | None) -> DataFrame:
    if not year:
        return population
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    return population.filter(F.col("completion_date").between(F.lit(first), F.lit(last)))


def healthy_volunteers_is(population: DataFrame, value: bool | None) -> DataFrame:
    if value is None:
        return population
    return population.filter(F.col("healthy_volunteers") == F.lit(bool(value)))


def multicountry_ids(locations: DataFrame) -> DataFrame:
    """Ids whose sites hold more than one distinct non-NULL country (exact)."""
    return (
        locations.filter(F.col("country").isNotNull())
        .groupBy("nct_id")
        .agg(F.count_distinct("country").alias("n"))
        .filter(F.col("n") > 1)
        .select("nct_id")
    )


def _has_sites(studies: DataFrame) -> bool:
    """Rows built with their own ``site_countries`` need no join to the locations."""
    return "site_countries" in studies.columns


def with_site_in(population: DataFrame, locations: DataFrame, country: str) -> DataFrame:
    if _has_sites(population):
        return population.filter(F.array_contains("site_countries", F.lit(country)))
    sites = locations.filter(F.col("country") == F.lit(country)).select("nct_id")
    return population.join(sites, "nct_id", "left_semi")


def multicountry(population: DataFrame, locations: DataFrame) -> DataFrame:
    if _has_sites(population):
        return population.filter(F.size("site_countries") > 1)
    return population.join(multicountry_ids(locations), "nct_id", "left_semi")


def geography(population: DataFrame, locations: DataFrame, multi: bool,
              country: str | None) -> DataFrame:
    if multi:
        return multicountry(population, locations)
    if country:
        return with_site_in(population, locations, country)
    return population


def duration_population(studies: DataFrame, locations: DataFrame,
                        filters: DurationFilters | None = None) -> DataFrame:
    """The filtered completed population every duration report reads."""
    f = filters or DurationFilters()
    pop = completed(studies)
    pop = completion_in_year(pop, f.year)
    pop = healthy_volunteers_is(pop, f.healthy_volunteers)
    return geography(pop, locations, f.multicountry, f.country)


def country_counts(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """``num_countries`` per study: distinct non-NULL site countries, 0 if none."""
    if _has_sites(studies):
        return studies.select("nct_id", F.size("site_countries").cast("bigint").alias("num_countries"))
    counts = (
        locations.filter(F.col("country").isNotNull())
        .groupBy("nct_id")
        .agg(F.count_distinct("country").alias("num_countries"))
    )
    return studies.select("nct_id").join(counts, "nct_id", "left").select(
        "nct_id", F.coalesce(F.col("num_countries"), F.lit(0)).cast("bigint").alias("num_countries")
    )


FILTER_COMPLETED_SQL = f"""
WITH {CURRENT_STUDIES_SQL}
SELECT nct_id, start_end FROM studies
WHERE overall_status = 'COMPLETED' AND start_end IS NOT NULL AND start_end >= 0
"""
