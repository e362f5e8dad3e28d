"""More jobs against brute force over the real table sets."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from phasewise import jobs
from tests import model as M
from tests.conftest import data_dir

DURATION = {"duration_summary", "duration_histogram", "duration_by_year", "duration_by_sponsor",
            "duration_studies"}
STATIC = {"summary_stats", "status_breakdown", "studies_by_year", "sponsor_class", "top_conditions",
          "top_countries", "fda_regulated", "intervention_types", "recent_studies",
          "enrollment_distribution", "countries_completed"}


UNANSWERED = (None,) * 5


def members(row):
    """What a request asks for, as a dict; or the status that refuses it."""
    if row["http_method"].upper() != "POST":
        return {"query": row["query_param"]}
    try:
        sent = json.loads("{}" if row["body"] is None else row["body"])
    except ValueError:
        return 400
    return sent if isinstance(sent, dict) else 500


def effective_filters(sent):
    """(year, healthy_volunteers, multicountry, country) of a duration query; ValueError for a year that is no integer."""
    sent = sent if isinstance(sent, dict) else {}
    year, volunteers, multi, country = map(sent.get, ["year", "healthy_volunteers", "multicountry", "country"])
    if isinstance(year, (list, dict)) and year:
        raise ValueError(year)
    return (int(year) if year else None, None if volunteers is None else bool(volunteers), bool(multi),
            None if multi else country or None)


def decode(row):
    """(method, query, status, unknown, then the four filters) by the rules of the endpoint."""
    method = row["http_method"].upper()
    if method == "OPTIONS":
        return (method, None, 200, *UNANSWERED)
    asked = members(row)
    if isinstance(asked, int) or not asked.get("query"):
        return (method, None, asked if isinstance(asked, int) else 400, *UNANSWERED)
    name = asked["query"]
    if name in DURATION:
        try:
            return (method, name, 200, False, *effective_filters(asked.get("filters")))
        except ValueError:
            return (method, name, 500, False, *UNANSWERED[1:])
    return (method, name, 200, name not in STATIC, *UNANSWERED[1:])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_decode_like_the_endpoint(spark, scale):
    d = data_dir(scale)
    rows = M.read_rows(d, "dashboard_requests")
    want = {r["request_id"]: decode(r) for r in rows}
    got = {r[0]: tuple(r[1:]) for r in jobs.answer_dashboard_requests(spark, d).collect()}
    assert got == want


def test_flatten_every_valid_record(spark):
    d = data_dir("odd")
    m = M.Model(d)
    cols = [n for n, _, _ in M.STUDY_PATHS] + ["has_results"]
    want = Counter()
    for r in m.classified:
        if r["status"] == "valid":
            flat = M.flatten(r["nct_id"], r["obj"])
            want[(r["source_key"], r["line_no"], r["nct_id"], *[flat[c] for c in cols])] += 1
    got = Counter(tuple(r) for r in jobs.flatten_studies(spark, d).select(
        "source_key", "line_no", "nct_id", *cols).collect())
    assert got == want


def test_file_outcomes_and_ledger(spark):
    d = data_dir("sf0.01")
    m = M.Model(d)
    ledger = {e["source_key"]: e for e in m.ledger}
    per_file = defaultdict(lambda: {"records": 0, "ids": set()})
    for r in m.classified:
        if r["status"] in ("valid", "missing_id"):
            per_file[r["source_key"]]["records"] += 1
        if r["status"] == "valid":
            per_file[r["source_key"]]["ids"].add(r["nct_id"])
    want = {}
    for key in m.page_keys:
        if key in ledger:
            want[key] = ("skipped", "Already processed", 0)
        elif per_file[key]["records"] == 0:
            want[key] = ("skipped", "Empty file", 0)
        else:
            want[key] = ("ok", None, len(per_file[key]["ids"]))
    got = {r[0]: tuple(r[1:]) for r in jobs.load_summary(spark, d).collect()}
    assert got == want
    assert [r[0] for r in jobs.pending_files(spark, d).collect()] == [k for k in m.page_keys if k not in ledger]
    after = {r.source_key: r.studies_upserted for r in jobs.file_ledger(spark, d, load_ts="2025-01-06").collect()}
    expected = {k: e["studies_upserted"] for k, e in ledger.items()}
    expected.update({k: v[2] for k, v in want.items() if v[0] == "ok"})
    assert after == expected
    summary = jobs.load_all(spark, d).first()
    assert (summary.files_processed, summary.files_skipped, summary.studies_upserted) == (
        sum(v[1] != "Already processed" for v in want.values()),
        sum(v[1] == "Already processed" for v in want.values()),
        sum(v[2] for v in want.values()))


def test_page_export_round_trip(spark):
    d = data_dir("sf0.01")
    m = M.Model(d, listed=False)
    got = jobs.paged_ndjson_export(spark, d, page_size=40).collect()
    assert Counter((r.nct_id, r.document) for r in got) == \
        Counter((nid, w["record"]) for nid, w in m.winners.items())


def test_cohort_extract(spark):
    d = data_dir("sf0.01")
    m = M.Model(d, listed=False)
    cohort = {nid for nid, w in m.winners.items()
              if "PHASE1" in (M.get(w["obj"], "protocolSection", "designModule", "phases") or [])
              and (m.studies[nid]["start_date"] or __import__("datetime").date.min).year >= 2015}
    row = jobs.extract_cohort_run(spark, d, run_id="20250106T060000Z", start_year=" 2015 ", page_size=25).first()
    assert row.total_records_fetched == len(cohort)
    assert row.total_pages == len(row.files) >= math.ceil(len(cohort) / 25)
    assert row.start_year_filter == "2015" and row.files == sorted(row.files)
    assert sorted(r[0] for r in jobs.cohort_filter(spark, d, start_year="2015").collect()) == sorted(cohort)
    assert {r[0] for r in jobs.cohort_filter(spark, d, start_year="abc").collect()} == {
        nid for nid, w in m.winners.items()
        if "PHASE1" in (M.get(w["obj"], "protocolSection", "designModule", "phases") or [])}


def test_run_manifests(spark):
    d = data_dir("sf0.01")
    m = M.Model(d)
    listed = {r["object_key"]: r for r in m.listing}
    runs = defaultdict(list)
    for key in m.page_keys:
        runs[key.split("/")[1]].append(key)
    nonblank = Counter(r["source_key"] for r in m.classified if r["status"] != "blank")
    got = {r.run_timestamp: r for r in jobs.run_manifest(spark, d).collect()}
    assert set(got) == set(runs)
    for run, keys in runs.items():
        r = got[run]
        assert r.files == sorted(keys) and r.total_pages == len(keys)
        assert r.total_records_fetched == sum(nonblank[k] for k in keys)
        assert r.completed_at == max(listed[k]["last_modified"] for k in keys).replace(tzinfo=None)


def test_integrity_audit_is_clean_after_a_full_load(spark):
    rows = dict(map(tuple, jobs.integrity_audit(spark, data_dir("odd")).collect()))
    assert len(rows) == 23
    too_long = rows.pop("studies_id_too_long")
    assert too_long >= 0
    assert set(rows.values()) == {0}


def as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


def test_dashboard_answers(spark, tmp_path):
    """Every distinct request, answered row by row."""
    d, root = data_dir("sf0.01"), str(tmp_path / "warehouse")
    jobs.force_reload_all(spark, d, warehouse=root)
    m = M.Model(d)
    asked = {(r[1], *r[4:]) for r in map(decode, M.read_rows(d, "dashboard_requests")) if r[2] == 200 and r[3] is False}
    portfolio = {name: [r.asDict() for r in getattr(jobs, name)(spark, d, warehouse=root).collect()] for name in STATIC}
    # Between equal counts, an answer numbers the missing status last.
    portfolio["status_breakdown"].sort(key=lambda r: (-r["value"], r["label"] is None, (r["label"] or "").encode()))
    limits = [("< 6 mo", 180), ("6-12 mo", 365), ("1-2 yr", 730), ("2-3 yr", 1095), ("3-5 yr", 1825), ("5+ yr", math.inf)]

    def mean(studies):
        return M.round_half_away(Fraction(sum(s["start_end"] for s in studies), len(studies)))

    def groups(studies, key):
        found = defaultdict(list)
        for s in studies:
            found[key(s)].append(s)
        return found

    def answer(name, *filters):
        if name in STATIC:
            return portfolio[name]
        pop = m.population(*filters)
        if name == "duration_summary":
            names = ["total_studies", "avg_duration_days", "median_duration_days", "min_duration_days", "max_duration_days"]
            return [dict(zip(names, M.duration_summary(pop)))]
        if name == "duration_histogram":
            buckets = groups(pop, lambda s: next(label for label, below in limits if s["start_end"] < below))
            return sorted(({"bucket": b, "count": len(ss), "sort_key": min(s["start_end"] for s in ss)}
                           for b, ss in buckets.items()), key=lambda r: r["sort_key"])
        if name == "duration_by_year":
            years = groups((s for s in pop if s["completion_date"]), lambda s: s["completion_date"].year)
            return [{"year": y, "studies": len(years[y]), "avg_duration_days": mean(years[y])}
                    for y in sorted(years) if 1990 <= y <= 2030]
        if name == "duration_by_sponsor":
            rows = [{"sponsor_class": c, "studies": len(ss), "avg_duration_days": mean(ss)}
                    for c, ss in groups(pop, lambda s: s["lead_sponsor_class"] or "UNKNOWN").items()]
            return sorted(rows, key=lambda r: (-r["avg_duration_days"], r["sponsor_class"].encode()))
        shown = ["nct_id", "brief_title", "start_date", "completion_date", "duration_days", "lead_sponsor_name",
                 "lead_sponsor_class", "enrollment_count", "healthy_volunteers", "num_countries"]
        longest = sorted(pop, key=lambda s: (-s["start_end"], s["nct_id"].encode()))[:100]
        return [{c: {**s, "duration_days": s["start_end"], "num_countries": len(m.countries(s["nct_id"]))}[c] for c in shown}
                for s in longest]

    want = {(*request, n, column): as_text(value) for request in asked
            for n, row in enumerate(answer(*request), 1) for column, value in row.items()}
    found = jobs.dashboard_answers(spark, d, warehouse=root).collect()
    assert len(found) == len(want)
    assert {tuple(r[:7]): r[7] for r in found} == want
