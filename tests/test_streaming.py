"""Streams: restart safety and agreement with the batch jobs."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from phasewise import jobs
from phasewise.plans.model import Landing, as_timestamp
from phasewise.plans.warehouse import Warehouse
from phasewise.sources.pages import folder_reader, table_reader
from phasewise.streaming.ingest import handle_arrivals, start_ingest
from phasewise.streaming.quarantine import start_quarantine
from phasewise.streaming.status import start_status_counts
from tests.conftest import data_dir

D = "sf0.01"


def _split_by(df, order, parts, out_dir):
    """Write ``df`` as ``parts`` files following ``order`` (one folder each)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(out_dir, f"chunk{p}")
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, chunks, source_dir, upto):
    """Make the first ``upto`` chunks visible in ``source_dir``."""
    os.makedirs(source_dir, exist_ok=True)
    for i, chunk in enumerate(chunks[:upto]):
        for name in os.listdir(chunk):
            if name.endswith(".parquet"):
                target = os.path.join(source_dir, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(chunk, name), target)


def test_quarantine_stream_restarts_exactly_once(spark, tmp_path):
    lines = Landing(spark, data_dir(D)).lines
    chunks = _split_by(lines, "source_key", 3, str(tmp_path / "chunks"))
    source, table, cp = str(tmp_path / "src"), str(tmp_path / "q"), str(tmp_path / "cp")
    for upto in (1, 3, 3):
        _feed(spark, chunks, source, upto)
        stream = spark.readStream.schema(lines.schema).parquet(source)
        start_quarantine(stream, table, cp).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(table).collect()))
    want = sorted(map(tuple, jobs.rejected_records(spark, data_dir(D)).collect()))
    assert got == want


def test_status_stream_equals_batch(spark, tmp_path):
    lines = Landing(spark, data_dir(D)).lines
    # Later keys first, so winning versions change as older files arrive.
    chunks = _split_by(lines, F.desc("source_key"), 3, str(tmp_path / "chunks"))
    source, cp = str(tmp_path / "src"), str(tmp_path / "cp")
    counts = Warehouse(spark, str(tmp_path / "counts"))
    for upto in (1, 2, 3):
        _feed(spark, chunks, source, upto)
        stream = spark.readStream.schema(lines.schema).parquet(source)
        start_status_counts(stream, counts, cp).awaitTermination()
    got = dict(map(tuple, counts.table("status_counts").collect()))
    studies = jobs.FullLoad(Landing(spark, data_dir(D)), listed=False).studies
    want = dict(map(tuple, studies.groupBy("overall_status").count().collect()))
    assert got == want


def test_ingest_stream_restart_matches_one_pass(spark, tmp_path):
    land = Landing(spark, data_dir(D))
    events = land.events
    chunks = _split_by(events, "received_at", 2, str(tmp_path / "chunks"))
    ts = as_timestamp("2025-01-06 06:00:00")

    def run(name, steps, pages=1000):
        source, cp = str(tmp_path / f"{name}-src"), str(tmp_path / f"{name}-cp")
        wh = Warehouse(spark, str(tmp_path / f"{name}-wh"), land.ledger)
        for upto in steps:
            _feed(spark, chunks, source, upto)
            stream = spark.readStream.schema(events.schema).parquet(source)
            start_ingest(stream, wh, land.listing, table_reader(land.lines), cp, ts, pages_per_load=pages).awaitTermination()
        return wh

    once = run("once", [2])
    twice = run("twice", [1, 2, 2], pages=40)
    outcome = lambda wh: sorted(map(tuple, wh.table("arrival_outcomes")
                                    .select("object_key", "status", "reason", "studies_upserted").collect()))
    assert outcome(once) == outcome(twice)
    keys = {r.object_key for r in events.select("object_key").distinct().collect()}
    assert {r[0] for r in outcome(once)} == keys
    cols = ["nct_id", "brief_title", "overall_status"]
    assert sorted(map(tuple, once.table("studies").select(*cols).collect())) == \
        sorted(map(tuple, twice.table("studies").select(*cols).collect()))
    ledger = once.table("processed_files")
    assert ledger.count() == ledger.select("source_key").distinct().count()


def test_a_load_reads_only_the_pages_that_arrived(spark, tmp_path):
    """Invented page files; those without a notification are not valid UTF-8 text files but folders, which no reader opens."""
    root = tmp_path / "landing + area"
    keys = [f"phase1/run {r}/page_{n}.ndjson" for r in (1, 2) for n in (1, 2)]
    for i, key in enumerate(keys[:3]):
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(
            '{"protocolSection": {"identificationModule": {"nctId": "N%d"}}}\n\n{"cut": \n' % (i // 2))
    (root / keys[3]).mkdir()
    listing = spark.createDataFrame([(k,) for k in keys], "object_key string")
    events = spark.createDataFrame(
        [(k, f"2024-01-0{n}") for k, n in [(keys[2], 3), (keys[0], 1), (keys[0], 4), (keys[1], 2), ("phase1/x.txt", 1)]],
        "object_key string, received_at string").withColumn("received_at", F.col("received_at").cast("timestamp"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    read, asked = folder_reader(spark, str(root)), []

    def reader(wanted):
        asked.append(wanted)
        return read(wanted)

    for _ in range(2):
        handle_arrivals(wh, listing, reader, events, as_timestamp("2025-01-06"), pages_per_load=2)
        assert asked == [[keys[0]], [keys[1], keys[2]]]
    assert {r.object_key: (r.status, r.studies_upserted) for r in wh.table("arrival_outcomes").collect()} == {
        keys[0]: ("ok", 1), keys[1]: ("ok", 1), keys[2]: ("ok", 1), "phase1/x.txt": ("skipped", None)}
    assert sorted(r.nct_id for r in wh.table("studies").collect()) == ["N0", "N1"]
    assert {(r.source_key, r.line_no) for r in wh.table("rejected_lines").collect()} == {(k, 3) for k in keys[:3]}


def test_table_pages_reach_the_scan_as_a_filter(spark):
    lines = table_reader(Landing(spark, data_dir(D)).lines)(["phase1/a.ndjson", "phase1/b.ndjson"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(source_key, [phase1/a.ndjson,phase1/b.ndjson])" in plan
