"""Approximate answers that cost one pass and bounded memory per task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def distinct_ids(valid: DataFrame, log_entries: int = 16) -> DataFrame:
    """Approximate number of distinct ``nct_id`` (one theta sketch, in one pass).

    A sketch of ``2 ** log_entries`` entries is exact below that number of ids;
    beyond it the standard error is 0.4% at the default size.
    """
    sketch = F.theta_sketch_agg("nct_id", log_entries)
    return valid.agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("distinct_ids"))


def country_study_counts(locations: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct studies per exact country, for every country.

    Each task builds one HyperLogLog++ sketch per country and only sketches
    are shuffled, so a country holding a large share of the sites is not a
    hot reducer.  rsd 2% gives at most 5% relative error at 95%.
    """
    return (
        locations.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("nct_id", rsd).cast("bigint").alias("studies"))
    )


def duration_quantiles(population: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``start_end`` (Greenwald-Khanna summaries).

    An accuracy of 10,000 bounds the rank error by N / 10,000, and small
    populations are answered exactly.  No rows for an empty population.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = population.agg(F.percentile_approx("start_end", qs, accuracy).alias("v"),
                            F.count(F.lit(1)).alias("n"))
    return (
        values.filter(F.col("n") > 0)
        .select(F.arrays_zip(qs.alias("q"), F.col("v").alias("duration_days")).alias("z"))
        .select(F.inline("z"))
        .select(F.col("q").cast("double"), F.col("duration_days").cast("int"))
    )


def heavy_hitters(values: DataFrame, column: str, k: int = 15, epsilon: float = 0.001) -> DataFrame:
    """Approximate most frequent values, found in one pass.

    Every task folds its batches into a Misra-Gries summary of
    ``1/epsilon`` counters; the summaries (not the rows) are shuffled and
    merged the same way.  Each count is underestimated by at most
    ``epsilon * M`` over M rows, so every value above M/k is kept, and only
    values whose estimate is at least ``M/k - epsilon*M`` are returned.
    """
    capacity = int(round(1 / epsilon))

    # Defined inside so that it is shipped to the Python workers by value.
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            summary = summary.add(batch["label"].dropna().value_counts(), fill_value=0)
            if len(summary) > capacity:
                # Keep the largest counters after subtracting the
                # (capacity+1)-th largest count from every counter.
                ordered = summary.sort_values(ascending=False)
                kept = ordered.iloc[:capacity] - ordered.iloc[capacity]
                summary = kept[kept > 0]
        # The task's row count travels as one more row, under a NULL label.
        yield pd.DataFrame({"label": list(summary.index.astype(object)) + [None],
                            "value": list(summary.values.astype("int64")) + [rows]})

    partial = values.select(F.col(column).alias("label")).mapInPandas(fold, "label string, value bigint")
    # Summing per-task summaries keeps the bound: each task undercounts a
    # value by at most its own rows / (capacity + 1).
    merged = partial.groupBy("label").agg(F.sum("value").alias("value"))
    # The row total comes from the same merged summaries (one pass over the data).
    rows = merged.filter(F.col("label").isNull()).agg(F.sum("value")).scalar()
    return (
        merged.filter(F.col("label").isNotNull() & (F.col("value") >= rows / k - rows * epsilon))
        .orderBy(F.desc("value"), "label")
        .limit(k)
        .select("label", F.col("value").cast("bigint"))
    )
