"""Approximate queries stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from phasewise import jobs
from phasewise.operators import sketches as SK
from phasewise.operators.filters import duration_population
from phasewise.plans.model import FullLoad, Landing
from tests.conftest import data_dir


def test_quantile_ranks(spark):
    fl = FullLoad(Landing(spark, data_dir("sf0.01")))
    pop = duration_population(fl.studies, fl.locations)
    values = sorted(r[0] for r in pop.select("start_end").collect())
    n = len(values)
    for q, v in SK.duration_quantiles(pop).collect():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks), (q, v)


def test_quantiles_of_one_and_none(spark):
    one = spark.createDataFrame([(7,)], "start_end int")
    assert {d for _, d in SK.duration_quantiles(one).collect()} == {7}
    assert SK.duration_quantiles(one.filter("start_end < 0")).count() == 0


def test_country_counts_close_to_exact(spark):
    locations = FullLoad(Landing(spark, data_dir("sf0.01"))).locations
    exact = dict(map(tuple, locations.filter("country is not null").groupBy("country")
                     .agg(F.count_distinct("nct_id")).collect()))
    approx = dict(map(tuple, SK.country_study_counts(locations).collect()))
    assert approx.keys() == exact.keys()
    for c, v in exact.items():
        assert abs(approx[c] - v) <= (0.05 * v if v >= 1000 else 50)


def test_distinct_ids_exact_when_small(spark):
    got = jobs.distinct_studies_approx(spark, data_dir("sf0.01")).first()[0]
    assert got == jobs.valid_records(spark, data_dir("sf0.01")).select("nct_id").distinct().count()


def test_heavy_hitters_bounds(spark):
    # Invented labels: two frequent ones and a long tail, spread over tasks.
    rows = [("a",)] * 300 + [("b",)] * 120 + [(f"t{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "label string").repartition(7)
    m = len(rows)
    got = dict(map(tuple, SK.heavy_hitters(df, "label", k=15, epsilon=0.01).collect()))
    exact = {"a": 300, "b": 120}
    assert set(got) == {"a", "b"}
    for label, value in got.items():
        assert exact[label] - 0.01 * m <= value <= exact[label]
