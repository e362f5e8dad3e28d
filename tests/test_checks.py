"""Operational checks and the sponsor portfolio against brute force."""

import statistics
from collections import defaultdict

from phasewise import jobs
from phasewise.operators.audit import integrity_audit
from phasewise.schemas import DATA_TABLES, table_schema
from tests import model as M
from tests.conftest import data_dir


def test_ledger_drift(spark):
    d = data_dir("sf0.01")
    m = M.Model(d)
    listed = {r["object_key"]: r["last_modified"] for r in m.listing}
    ids = defaultdict(set)
    for r in m.classified:
        if r["status"] == "valid":
            ids[r["source_key"]].add(r["nct_id"])
    got = {r.source_key: r for r in jobs.ledger_drift(spark, d).collect()}
    assert set(got) == {e["source_key"] for e in m.ledger}
    for e in m.ledger:
        row = got[e["source_key"]]
        present = e["source_key"] in listed
        assert row.listed == present
        assert row.current_studies == (len(ids[e["source_key"]]) if present else None)
        assert row.count_differs == (present and e["studies_upserted"] != len(ids[e["source_key"]]))
        later = present and e["processed_at"] is not None and listed[e["source_key"]] > e["processed_at"]
        assert row.reuploaded_after_load == later


def test_notification_latency(spark):
    d = data_dir("sf0.01")
    events = {(r["event_id"], r["received_at"]): r for r in M.read_rows(d, "arrival_events")}
    per_day = defaultdict(list)
    for r in events.values():
        per_day[r["received_at"].date()].append((r["received_at"] - r["event_time"]).total_seconds())
    got = {r.day: r for r in jobs.notification_latency(spark, d).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        assert got[day].deliveries == len(delays)
        assert abs(got[day].max_delay_s - max(delays)) < 1e-6
        assert got[day].median_delay_s in delays


def test_sponsor_portfolio(spark):
    d = data_dir("odd")
    m = M.Model(d)
    groups = defaultdict(list)
    for s in m.studies.values():
        if s["lead_sponsor_name"] is not None:
            groups[s["lead_sponsor_name"]].append(s)
    got = {r.sponsor: (r.studies, r.completed, r.median_duration_days)
           for r in jobs.sponsor_portfolio(spark, d).collect()}
    want = {}
    for name, ss in groups.items():
        done = [s["start_end"] for s in ss if s["overall_status"] == "COMPLETED"
                and s["start_end"] is not None and s["start_end"] >= 0]
        want[name] = (len(ss), sum(s["overall_status"] == "COMPLETED" for s in ss),
                      float(statistics.median(done)) if done else None)
    assert got == want


def test_version_rollbacks(spark):
    d = data_dir("sf0.01")
    m = M.Model(d)
    newest = {}
    for r in m.classified:
        if r["status"] != "valid" or r["source_key"] not in set(m.page_keys):
            continue
        lupd = M.parse_date(M.get(r["obj"], "protocolSection", "statusModule", "lastUpdatePostDateStruct", "date"))
        if lupd is not None:
            key = (lupd, r["source_key"])
            if r["nct_id"] not in newest or key > newest[r["nct_id"]]:
                newest[r["nct_id"]] = key
    want = set()
    for nid, w in m.winners.items():
        wd = m.studies[nid]["last_update_post_date"]
        if nid in newest and (wd is None or wd < newest[nid][0]):
            want.add((nid, w["source_key"], wd, newest[nid][1], newest[nid][0]))
    assert {tuple(r) for r in jobs.version_rollbacks(spark, d).collect()} == want


def test_duplicate_ids_in_file(spark):
    d = data_dir("odd")
    m = M.Model(d)
    groups = defaultdict(list)
    for r in m.classified:
        if r["status"] == "valid":
            groups[(r["source_key"], r["nct_id"])].append(r["record"])
    want = {(k[0], k[1], len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    assert {tuple(r) for r in jobs.duplicate_ids_in_file(spark, d).collect()} == want


def test_integrity_audit_counts_violations(spark):
    """Invented rows that break every rule."""
    broken = {
        "studies": ["A", "A", "A", "B", None, None, "C" * 21],
        "study_phases": [("A", "P1"), ("A", "P1"), ("A", "P2"), ("X", "P1"), (None, "P1"), (None, "P1")],
        "study_sponsors": [("B", "lead", "n", "c1"), ("B", "lead", "n", "c2"), ("B", "other", "n", "c2"), ("B", "lead", None, None)],
        "study_locations": [("X",), ("X",), (None,), ("A",)],
        "processed_files": [("f",), ("f",), ("g",)],
    }
    tables = {}
    for name in [*DATA_TABLES, "processed_files"]:
        schema = table_schema(name)
        rows = [r if isinstance(r, tuple) else (r,) for r in broken.get(name, [])]
        tables[name] = spark.createDataFrame([(*r, *[None] * (len(schema) - len(r))) for r in rows], schema)
    found = dict(map(tuple, integrity_audit(tables).collect()))
    assert len(found) == 23
    assert {k: v for k, v in found.items() if v} == {
        "studies_null_id": 2, "studies_duplicate_id": 2, "studies_id_too_long": 1,
        "study_phases_null_id": 2, "study_phases_orphan": 1, "study_phases_duplicate_key": 2,
        "study_sponsors_duplicate_key": 1, "study_locations_null_id": 1, "study_locations_orphan": 2,
        "processed_files_duplicate_key": 1}
