"""Incremental loads over a small invented landing area."""

import json

import pytest
from pyspark.sql import functions as F

from phasewise.operators.versions import pick_winners, with_documents
from phasewise.plans.load import changed_tables, load_files
from phasewise.plans.model import as_timestamp
from phasewise.plans.warehouse import PARTITIONS, Warehouse
from phasewise.sources.landing import NoLandedFiles, landing_files
from phasewise.sources.ndjson import classify_lines

LINES = "source_key string, run_id string, line_no int, line string"
LISTING = "object_key string, size_bytes bigint"


def doc(nid, title=None, sites=(), status="COMPLETED", updated="2024-01-01"):
    """An invented study document."""
    ident = {"nctId": nid}
    if title is not None:
        ident["briefTitle"] = title
    return json.dumps({
        "protocolSection": {
            "identificationModule": ident,
            "statusModule": {"overallStatus": status, "lastUpdatePostDateStruct": {"date": updated}},
            "contactsLocationsModule": {"locations": [{"facility": f"Site {i}", "country": c}
                                                      for i, c in enumerate(sites)]},
        }
    })


RUN1 = "phase1/20240101T060000Z/page_00001.ndjson"
RUN2 = "phase1/20240108T060000Z/page_00001.ndjson"
BAD = "phase1/20240115T060000Z/page_00001.ndjson"


class Landing:
    def __init__(self, spark, files):
        self.spark = spark
        self.files = files

    @property
    def lines(self):
        rows = [(k, k.split("/")[1], i + 1, l) for k, ls in self.files.items() for i, l in enumerate(ls)]
        return self.spark.createDataFrame(rows, LINES)

    @property
    def listing(self):
        return self.spark.createDataFrame([(k, len("\n".join(v))) for k, v in self.files.items()], LISTING)


def load(wh, landing, run_id=None, force=False, ts="2024-02-01 00:00:00", after_write=None):
    files = landing_files(landing.listing, "phase1/", run_id).select("object_key")
    summary, _ = load_files(wh, files, landing.lines, force=force, load_ts=as_timestamp(ts),
                            after_write=after_write)
    return summary.files_processed, summary.files_skipped, summary.studies_upserted


def state(wh):
    studies = {r.nct_id: (r.brief_title, r.created_at.isoformat()) for r in wh.table("studies").collect()}
    sites = sorted((r.nct_id, r.facility) for r in wh.table("study_locations").collect())
    return studies, sites


def test_load_scenario(spark, tmp_path):
    files = {
        RUN1: [doc("X", "first", ["US", "CA"]), doc("Y", "y")],
        RUN2: [doc("X", None, []), doc("Z", "z")],
    }
    landing = Landing(spark, files)
    wh = Warehouse(spark, str(tmp_path / "wh"))

    assert load(wh, landing, "20240101T060000Z", ts="2024-02-01 00:00:00") == (1, 0, 2)
    studies, sites = state(wh)
    assert set(studies) == {"X", "Y"} and len(sites) == 2

    assert load(wh, landing, "20240101T060000Z") == (0, 1, 0)
    assert state(wh) == (studies, sites)

    assert load(wh, landing, ts="2024-02-02 00:00:00") == (1, 1, 2)
    studies3, sites3 = state(wh)
    assert set(studies3) == {"X", "Y", "Z"}
    assert studies3["X"] == (None, studies["X"][1])
    assert sites3 == []

    assert load(wh, landing, "20240101T060000Z", force=True, ts="2024-02-03 00:00:00") == (1, 0, 2)
    studies4, sites4 = state(wh)
    assert studies4["X"][0] == "first" and "Z" in studies4 and len(sites4) == 2

    assert load(wh, landing, force=True, ts="2024-02-04 00:00:00") == (2, 0, 4)
    studies5, sites5 = state(wh)
    assert {k: v[0] for k, v in studies5.items()} == {k: v[0] for k, v in studies3.items()}
    assert sites5 == []

    files[BAD] = ["{not json", "{'single': 'quotes'}"]
    ledger_before = {r.source_key for r in wh.table("processed_files").collect()}
    assert load(wh, Landing(spark, files)) == (1, 2, 0)
    assert {r.source_key for r in wh.table("processed_files").collect()} == ledger_before
    assert {r.source_key for r in wh.table("rejected_lines").collect()} == {BAD}

    with pytest.raises(NoLandedFiles):
        load(wh, Landing(spark, files), "20990101T000000Z")


def test_same_id_twice_in_one_file(spark, tmp_path):
    older = doc("X", "older", updated="2023-01-01")
    newer = doc("X", "newer", updated="2024-01-01")
    landing = Landing(spark, {RUN1: [newer, older, older]})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert load(wh, landing) == (1, 0, 1)
    assert [r.brief_title for r in wh.table("studies").collect()] == ["newer"]
    assert wh.table("processed_files").first().studies_upserted == 1


def test_only_partitions_of_the_loaded_ids_are_written(spark, tmp_path):
    files = {RUN1: [doc(f"N{i}", "old", ["US"] * 2) for i in range(200)], RUN2: [doc("N7", "new", ["DE"])]}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, Landing(spark, files), "20240101T060000Z")
    before = wh.current()
    assert load(wh, Landing(spark, files), ts="2024-02-02 00:00:00") == (1, 1, 1)
    after = wh.current()
    for name in ["studies", "study_locations"]:
        moved = [part for part, folder in after.tables[name].items() if before.tables[name][part] != folder]
        assert len(before.tables[name]) == PARTITIONS and len(moved) == 1
    assert wh.table("studies").count() == 200 and wh.table("study_locations").count() == 399
    row = wh.table("studies").where("nct_id = 'N7'").first()
    assert row.brief_title == "new" and row.created_at < row.updated_at
    assert wh.table("studies", before).where("brief_title = 'new'").count() == 0

    # Only what this object wrote and the newest snapshot no longer uses is removed.
    retired = wh.retire_superseded()
    assert len(retired) == len(set(retired)) > 0 and not any((tmp_path / "wh" / f.split("/wh/")[1]).exists() for f in retired)
    assert wh.table("study_locations").count() == 399
    assert Warehouse(spark, str(tmp_path / "wh")).retire_superseded() == []


def test_stored_rows_are_not_moved(spark, tmp_path):
    """The plans of a load hold no exchange above the stored rows of any table."""
    landing = Landing(spark, {RUN1: [doc(f"N{i}", "old", ["US"]) for i in range(50)]})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, landing)
    writer = wh.begin()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        winners = pick_winners(classify_lines(landing.lines.limit(9)).where("status = 'valid'").drop("doc"))
        docs, parts = writer.stage("documents", with_documents(winners).select("nct_id", "doc"), "nct_id")
        changed = changed_tables(writer, docs, parts, as_timestamp(None))
        for name in ["studies", "study_locations"]:
            plan = changed[name]._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan and "SortMergeJoin" in plan, name
            assert 9 <= changed[name].count() <= 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        writer.release()


def test_a_load_without_news_writes_nothing(spark, tmp_path):
    landing = Landing(spark, {RUN1: [doc("X")], BAD: ["{not json", "[]x"]})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert load(wh, landing) == (2, 0, 1)
    before = sorted(p.name for p in (tmp_path / "wh").rglob("*"))
    assert load(wh, landing) == (1, 1, 0)
    assert sorted(p.name for p in (tmp_path / "wh").rglob("*")) == before


def test_stale_later_file_still_wins(spark, tmp_path):
    landing = Landing(spark, {RUN1: [doc("X", "new", updated="2024-05-01")],
                              RUN2: [doc("X", "stale", updated="2020-01-01")]})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, landing)
    assert wh.table("studies").first().brief_title == "stale"


class Stop(RuntimeError):
    pass


def test_interrupted_load_resumes_to_the_same_tables(spark, tmp_path):
    files = {RUN1: [doc("X", "a", ["US"]), doc("Y", "b")], RUN2: [doc("Z", "c", ["DE", "FR"])]}
    landing = Landing(spark, files)
    whole = Warehouse(spark, str(tmp_path / "whole"))
    load(whole, landing)

    broken = Warehouse(spark, str(tmp_path / "broken"))

    def stop(name):
        if name == "study_locations":
            raise Stop(name)

    with pytest.raises(Stop):
        load(broken, landing, after_write=stop)
    assert broken.current() is None
    assert broken.table("studies").count() == 0
    load(broken, landing)
    for table in ["studies", "study_locations", "processed_files"]:
        cols = [c for c in whole.table(table).columns if c not in ("created_at", "updated_at", "processed_at")]
        assert sorted(map(tuple, broken.table(table).select(*cols).collect())) == \
            sorted(map(tuple, whole.table(table).select(*cols).collect()))
    assert load(broken, landing) == (0, 2, 0)


def test_seeded_ledger_skips_files(spark, tmp_path):
    landing = Landing(spark, {RUN1: [doc("X")], RUN2: [doc("Y")]})
    seed = spark.createDataFrame([(RUN1, None, None)], "source_key string, studies_upserted int, processed_at timestamp")
    wh = Warehouse(spark, str(tmp_path / "wh"), seed)
    assert load(wh, landing) == (1, 1, 1)
    ledger = {r.source_key: r.studies_upserted for r in wh.table("processed_files").collect()}
    assert ledger == {RUN1: None, RUN2: 1}
    assert [r.nct_id for r in wh.table("studies").collect()] == ["Y"]
    assert load(wh, landing, force=True) == (2, 0, 2)
    assert wh.table("studies").filter(F.col("nct_id") == "X").count() == 1


def test_single_file_outcomes(spark, tmp_path):
    # Invented files: one without ids, one blank, one already in the ledger.
    no_ids = "phase1/20240122T060000Z/page_00001.ndjson"
    blank = "phase1/20240129T060000Z/page_00001.ndjson"
    files = {RUN1: [doc("X")], no_ids: ["{}", '{"protocolSection": {}}'], blank: ["  ", "{bad"]}
    landing = Landing(spark, files)
    seed = spark.createDataFrame([(RUN1, 1, None)], "source_key string, studies_upserted int, processed_at timestamp")
    wh = Warehouse(spark, str(tmp_path / "wh"), seed)

    def one(key, force=False):
        keys = spark.createDataFrame([(key,)], "object_key string")
        _, outcomes = load_files(wh, keys, landing.lines, force=force, load_ts=as_timestamp("2024-03-01"))
        return tuple(outcomes.select("status", "reason", "studies_upserted").first())

    assert one(RUN1) == ("skipped", "Already processed", None)
    assert one(blank) == ("skipped", "Empty file", None)
    assert one(no_ids) == ("ok", None, 0)
    assert one(RUN1, force=True) == ("ok", None, 1)
    ledger = {r.source_key: r.studies_upserted for r in wh.table("processed_files").collect()}
    assert ledger == {RUN1: 1, no_ids: 0}
    assert {(r.source_key, r.reason) for r in wh.table("rejected_lines").collect()} == {
        (blank, "malformed_json"), (no_ids, "missing_id")}


def test_create_tables_is_idempotent(spark, tmp_path):
    seed = spark.createDataFrame([(RUN1, 3, None)], "source_key string, studies_upserted int, processed_at timestamp")
    wh = Warehouse(spark, str(tmp_path / "wh"), seed)
    first = wh.create_tables()
    assert wh.create_tables().number == first.number
    assert wh.table("studies").count() == 0
    assert [tuple(r) for r in wh.table("processed_files").collect()] == [(RUN1, 3, None)]
    landing = Landing(spark, {RUN1: [doc("X")], RUN2: [doc("Y")]})
    assert load(wh, landing) == (1, 1, 1)
