"""Findings across tables, and the jobs that other tests leave out, against the row-by-row model."""

import datetime as dt
import hashlib
import json
import statistics
from collections import Counter, defaultdict

import pytest

from phasewise import jobs
from phasewise.plans.extract import accepted_start_year
from phasewise.operators.children import CHILD_BUILDERS
from phasewise.plans.load import files_to_read, load_page_folder
from phasewise.plans.model import as_timestamp
from phasewise.plans.warehouse import Warehouse
from phasewise.sources import ndjson
from tests import model as M
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model():
    return M.Model(data_dir("sf0.01"))


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_site_rankings(spark, model):
    sites = defaultdict(set)
    for r in model.tables["study_locations"]:
        if r[1] is not None:
            sites[r[1], r[3], r[5]].add(r[0])
    counts = Counter(len(v) for v in sites.values())
    want = Counter((*k, len(v), 1 + sum(n for c, n in counts.items() if c > len(v))) for k, v in sites.items())
    assert rows(jobs.site_rankings(spark, data_dir("sf0.01"))) == want


def test_treatments_by_condition(spark, model):
    terms = {name: defaultdict(set) for name in ("condition_mesh_terms", "intervention_mesh_terms")}
    for name, by in terms.items():
        for nct_id, _, term, ancestor in model.tables[name]:
            if term is not None and not ancestor:
                by[nct_id].add(term)
    days = {s["nct_id"]: s["start_end"] for s in model.completed()}
    pairs = defaultdict(list)
    for nct_id, conditions in terms["condition_mesh_terms"].items():
        for c in conditions:
            for i in terms["intervention_mesh_terms"][nct_id]:
                pairs[c, i].append(days.get(nct_id))
    want = Counter()
    for key, values in pairs.items():
        known = [v for v in values if v is not None]
        want[(*key, len(values), len(known), float(statistics.median(known)) if known else None)] += 1
    assert rows(jobs.treatments_by_condition(spark, data_dir("sf0.01"))) == want


def test_study_history(spark, model):
    best = {}
    for r in model.classified:
        if r["status"] == "valid" and r["source_key"] in set(model.page_keys):
            posted = M.parse_date(M.get(r["obj"], "protocolSection", "statusModule", "lastUpdatePostDateStruct", "date"))
            rank = (posted is not None, posted or dt.date.min, hashlib.sha256(r["line"].encode()).hexdigest(), r["line_no"])
            key = (r["nct_id"], r["source_key"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, M.flatten(r["nct_id"], r["obj"]))
    spans = defaultdict(list)
    for (nct_id, key), (_, s) in sorted(best.items()):
        values = (s["overall_status"], s["completion_date"], s["enrollment_count"])
        if not spans[nct_id] or spans[nct_id][-1][1] != values:
            spans[nct_id].append((key, values))
    want = Counter((n, i, key, own[i][0] if i < len(own) else None, *values)
                   for n, own in spans.items() for i, (key, values) in enumerate(own, 1))
    assert rows(jobs.study_history(spark, data_dir("sf0.01"))) == want


def test_reload_stale_pages(spark, model):
    modified = {r["object_key"]: r["last_modified"] for r in model.listing}
    stale = {r["source_key"] for r in model.ledger if r["source_key"] in set(model.page_keys)
             and r["processed_at"] is not None and r["processed_at"] < modified[r["source_key"]]}
    found = jobs.reload_stale_pages(spark, data_dir("sf0.01")).collect()
    assert {r["object_key"] for r in found} == stale and len(found) == len(stale)
    assert all(r["status"] == "ok" or r["reason"] == "Empty file" for r in found)


def test_regulated_and_intervention_types(spark, model):
    types = Counter(r[1] or "UNKNOWN" for r in model.tables["study_interventions"])
    got = Counter()
    for label, value in jobs.intervention_types(spark, data_dir("sf0.01")).collect():
        got[label] += value
    assert got == types
    flags = Counter(s["is_fda_regulated_drug"] for s in model.studies.values())
    values = sorted(r[1] for r in jobs.fda_regulated(spark, data_dir("sf0.01")).collect())
    assert values == sorted(n for flag, n in flags.items() if flag is not None)


def test_streams_read_folders_and_single_files(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("registry_lines", "landing_objects", "ledger_entries", "arrival_events"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for folder in (source, str(tmp_path)):
        assert rows(jobs.stream_status_breakdown(spark, folder)) == rows(jobs.status_breakdown(spark, source))
        assert rows(jobs.stream_rejected_records(spark, folder)) == rows(jobs.rejected_records(spark, source))
    assert rows(jobs.stream_ingest(spark, source)) == rows(jobs.stream_ingest(spark, str(tmp_path)))


def test_strict_json(spark):
    # Made-up lines, each corrupted in one way or not at all.
    study = '{"protocolSection":{"identificationModule":{"nctId":"NCT1"}}'
    lines = [study + end for end in ("}", '},"x":1', '},"doc":{}', ',"a":NaN}', ',"a":-Infinity}', ',"a":1,}', ',"a":1.5e3}', "} {}", "")]

    def strict(text):
        try:
            json.loads(text, parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            return "malformed_json"
        return "valid"

    df = spark.createDataFrame([("k", i, x) for i, x in enumerate(lines)], "source_key string, line_no int, line string")
    assert {r["line_no"]: r["status"] for r in ndjson.classify_lines(df).collect()} == {i: strict(x) for i, x in enumerate(lines)}


def test_ledgered_files_are_not_read(spark):
    files = spark.createDataFrame([("a",), ("b",)], "object_key string")
    ledger = spark.createDataFrame([("a",)], "source_key string")
    assert rows(files_to_read(files, ledger, False)) == Counter([("b",)])
    assert files_to_read(files, ledger, True).count() == 2


def test_version_shuffle_moves_no_text(spark):
    for job in (jobs.status_breakdown, jobs.duration_summary, jobs.study_phases):
        plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
        exchanges = [x for x in plan.splitlines() if "Sort [nct_id" in x or "hashpartitioning(nct_id" in x]
        assert exchanges and not any(" line#" in x for x in exchanges)


def test_start_year():
    assert [accepted_start_year(y) for y in ("+-2020", "--1", "+2020", " 2021 ", "²020", None, 1899)] == [None, None, 2020, 2021, None, None, None]


def test_cohort_warehouse(spark, model):
    cohort = [n for n, w in model.winners.items()
              if "PHASE1" in (M.get(w["obj"], "protocolSection", "designModule", "phases") or [])]
    children = {name: Counter(r[0] for r in model.tables[name]) for name in CHILD_BUILDERS}
    got = jobs.cohort_warehouse(spark, data_dir("sf0.01"), page_size=40)
    assert got.columns[4:] == list(CHILD_BUILDERS)
    assert {r["nct_id"] for r in got.collect()} == set(cohort) and got.count() == len(cohort)
    for r in got.collect():
        stored = model.studies[r["nct_id"]]
        assert (r["overall_status"], r["start_date"]) == (stored["overall_status"], stored["start_date"])
        assert [r[name] for name in children] == [children[name][r["nct_id"]] for name in children]


def test_page_folder_with_bad_files(spark, tmp_path):
    """Page files made up for the test: a good one with bad lines, a malformed one, an empty one and another kind."""
    study = json.dumps({"protocolSection": {"identificationModule": {"nctId": "NCT00000001"}}})
    pages = tmp_path / "pages"
    pages.mkdir()
    for name, text in {"a.ndjson": f"{study}\n\n{study},\n", "b.ndjson": "{\n", "c.ndjson": "", "d.txt": study}.items():
        (pages / name).write_text(text)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    _, outcomes = load_page_folder(warehouse, str(pages), load_ts=as_timestamp("2025-01-01"))
    assert {(r["object_key"], r["status"]) for r in outcomes.collect()} == {("a.ndjson", "ok"), ("b.ndjson", "skipped")}
    assert [r["nct_id"] for r in warehouse.table("studies").collect()] == ["NCT00000001"]
    assert [r["source_key"] for r in warehouse.table("processed_files").collect()] == ["a.ndjson"]
