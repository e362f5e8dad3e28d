"""The full-load warehouse and its reports against the brute-force model."""

from collections import Counter
from fractions import Fraction

import pytest

from phasewise import jobs
from phasewise.operators import reports as R
from phasewise.operators.filters import DurationFilters
from phasewise.plans.model import FullLoad, Landing
from tests import model as M
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    d = data_dir(request.param)
    fl = FullLoad(Landing(spark, d), load_ts="2025-01-06 06:00:00")
    # Keep the parsed documents in memory across the tests of one table set.
    fl.__dict__["documents"] = fl.documents.cache()
    yield d, M.Model(d), fl
    fl.documents.unpersist()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_studies_match_model(case):
    _, model, fl = case
    cols = ["nct_id"] + [n for n, _, _ in M.STUDY_PATHS] + ["has_results", "start_end"]
    got = {r["nct_id"]: tuple(r[c] for c in cols) for r in fl.studies.select(*cols).collect()}
    want = {nid: tuple(s[c] for c in cols) for nid, s in model.studies.items()}
    assert got.keys() == want.keys()
    diffs = [(k, c, got[k][i], want[k][i]) for k in want for i, c in enumerate(cols) if got[k][i] != want[k][i]]
    assert diffs == []


@pytest.mark.parametrize("table", ["study_phases", "study_conditions", "study_interventions", "study_outcomes",
                                   "study_locations", "study_sponsors", "condition_mesh_terms",
                                   "intervention_mesh_terms"])
def test_child_tables_match_model(case, table):
    _, model, fl = case
    assert Counter(_rows(fl.child(table))) == Counter(model.tables[table])


def test_portfolio_reports(case):
    _, model, fl = case
    studies = list(model.studies.values())
    assert Counter(dict(_rows(R.status_breakdown(fl.studies)))) == M.status_counts(studies)
    got = Counter(_rows(R.sponsor_class(fl.studies)))
    raw = Counter(s["lead_sponsor_class"] for s in studies)
    assert got == Counter((k if k is not None else "UNKNOWN", v) for k, v in raw.items())
    stats = R.summary_stats(fl.studies).first()
    assert stats["total_studies"] == len(studies)
    assert stats["completed"] == sum(s["overall_status"] == "COMPLETED" for s in studies)
    assert stats["healthy_volunteers"] == sum(s["healthy_volunteers"] is True for s in studies)
    assert stats["has_results"] == sum(s["has_results"] is True for s in studies)
    years = Counter(s["start_date"].year for s in studies if s["start_date"] and 1990 <= s["start_date"].year <= 2030)
    assert dict(_rows(R.studies_by_year(fl.studies))) == dict(years)


def test_top_k_reports(case):
    _, model, fl = case
    conds = Counter(c for _, c in model.tables["study_conditions"])
    want = sorted(conds.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:15]
    assert _rows(R.top_conditions(fl.child("study_conditions"))) == want
    per_country = Counter()
    for nid, country in {(r[0], r[5]) for r in model.tables["study_locations"] if r[5] is not None}:
        per_country[country] += 1
    want = sorted(per_country.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:15]
    assert _rows(R.top_countries(fl.locations)) == want
    dated = [s for s in model.studies.values() if s["start_date"]]
    dated.sort(key=lambda s: s["nct_id"].encode())
    dated.sort(key=lambda s: s["start_date"], reverse=True)
    assert [r["nct_id"] for r in R.recent_studies(fl.studies).collect()] == [s["nct_id"] for s in dated[:25]]


FILTERS = [
    DurationFilters(),
    DurationFilters(year=2020, healthy_volunteers=True),
    DurationFilters(healthy_volunteers=False, multicountry=True, country="Germany"),
    DurationFilters(country="Germany"),
    DurationFilters(country="germany"),
    DurationFilters(year=2015, healthy_volunteers=False, country="United States"),
]


@pytest.mark.parametrize("f", FILTERS, ids=str)
def test_duration_reports(case, f):
    _, model, fl = case
    pop = model.population(f.year, f.healthy_volunteers, f.multicountry, f.country)
    got = tuple(R.duration_summary(fl.studies, fl.locations, f).first())
    assert got == M.duration_summary(pop)
    hist = _rows(R.duration_histogram(fl.studies, fl.locations, f))
    assert sum(c for _, c, _ in hist) == len(pop)
    assert [k for _, _, k in hist] == sorted(k for _, _, k in hist)
    by_class = {}
    for s in pop:
        by_class.setdefault(s["lead_sponsor_class"] or "UNKNOWN", []).append(s["start_end"])
    want = {k: (len(v), M.round_half_away(Fraction(sum(v), len(v)))) for k, v in by_class.items()}
    got = {r[0]: (r[1], r[2]) for r in _rows(R.duration_by_sponsor(fl.studies, fl.locations, f))}
    assert got == want
    longest = sorted(pop, key=lambda s: s["nct_id"].encode())
    longest.sort(key=lambda s: s["start_end"], reverse=True)
    got = [(r["nct_id"], r["duration_days"], r["num_countries"])
           for r in R.duration_studies(fl.studies, fl.locations, f).collect()]
    assert got == [(s["nct_id"], s["start_end"], len(model.countries(s["nct_id"]))) for s in longest[:100]]
    shares = {r[0]: r[2] for r in _rows(R.duration_share_of_max(fl.studies, fl.locations, f))}
    top = max((s["start_end"] for s in pop), default=0)
    assert shares == {s["nct_id"]: M.round_half_away(Fraction(100 * s["start_end"], top)) if top else 0
                      for s in pop}


def test_scan_classes(case, spark):
    d, model, _ = case
    got = Counter(r[0] for r in jobs.rejected_records(spark, d).select("reason").collect())
    want = Counter(r["status"] for r in model.classified if r["status"] in ("malformed_json", "missing_id"))
    assert got == want
    got = {(r[0], r[1]) for r in jobs.valid_records(spark, d).select("source_key", "line_no").collect()}
    assert got == {(r["source_key"], r["line_no"]) for r in model.classified if r["status"] == "valid"}
    summary = jobs.landing_run_summary(spark, d).collect()
    assert sum(r["lines"] for r in summary) == len(model.lines)
    for r in summary:
        assert r["blank_lines"] + r["malformed_lines"] + r["missing_id_lines"] + r["valid_records"] == r["lines"]
