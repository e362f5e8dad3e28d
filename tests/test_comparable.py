"""Comparable studies against a comparison of every study with every completed one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from phasewise import jobs
from phasewise.operators.comparable import comparable_studies, study_headings
from tests.conftest import data_dir
from tests.model import Model


@pytest.fixture(scope="module")
def model():
    return Model(data_dir("sf0.01"))


def brute_force(headings, completed, k=10):
    """``headings``: id to set; ``completed``: id to (completion date, days)."""
    out = set()
    for study, own in headings.items():
        ranked = sorted(
            (-len(own & headings[other]) / len(own | headings[other]), -day.toordinal(), other, days)
            for other, (day, days) in completed.items() if other != study and own & headings.get(other, set()))
        out |= {(study, place, other, -far, days) for place, (far, _, other, days) in enumerate(ranked[:k], 1)}
    return out


@pytest.mark.parametrize("most_combined", [0, 3, 8])
def test_any_split_of_the_studies_gives_the_exact_nearest(spark, most_combined):
    rng = random.Random(5)
    names = [f"h{i}" for i in range(12)]
    # The first heading is in most studies, many studies have equal headings, and dates repeat.
    headings = {f"S{i:03}": {names[0], *rng.sample(names, rng.choice([0, 1, 1, 2, 4, 6]))} if i % 5 else {names[i % 12]}
                for i in range(160)}
    completed = {s: (dt.date(2020, 1, rng.randint(1, 5)), rng.randint(0, 900)) for s in headings if rng.random() < 0.6}
    completed["S999"] = (dt.date(2021, 1, 1), 1)  # no headings
    found = comparable_studies(
        spark.createDataFrame([(s, sorted(h)) for s, h in headings.items()], "nct_id string, headings array<string>"),
        spark.createDataFrame([(s, *v) for s, v in completed.items()], "nct_id string, completion_date date, start_end int"),
        k=4, most_combined=most_combined).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(headings, completed, 4)


def test_headings_are_direct_distinct_and_of_two_kinds(spark):
    schema = "nct_id string, term string, is_ancestor boolean"
    conditions = spark.createDataFrame([("A", "x", False), ("A", "x", False), ("A", "y", True), ("B", None, False)], schema)
    interventions = spark.createDataFrame([("A", "x", False)], schema)
    assert [tuple(r) for r in study_headings(conditions, interventions).collect()] == [("A", ["c:x", "i:x"])]


def test_no_completed_study_gives_no_rows(spark):
    headings = spark.createDataFrame([("A", ["c:x"])], "nct_id string, headings array<string>")
    completed = spark.createDataFrame([], "nct_id string, completion_date date, start_end int")
    assert comparable_studies(headings, completed).collect() == []


def test_job_matches_the_model(spark, model):
    headings = defaultdict(set)
    for name in ("condition_mesh_terms", "intervention_mesh_terms"):
        for nct_id, _, term, ancestor in model.tables[name]:
            if term is not None and not ancestor:
                headings[nct_id].add((name, term))
    completed = {s["nct_id"]: (s["completion_date"], s["start_end"]) for s in model.completed()}
    found = jobs.comparable_studies(spark, data_dir("sf0.01")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(dict(headings), completed)
