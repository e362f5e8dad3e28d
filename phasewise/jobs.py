"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``registry_lines``, ``landing_objects``, ``ledger_entries``,
``arrival_events``, ``dashboard_requests`` as Parquet) and returns a
DataFrame.  Jobs that write (loads, exports, quarantine, streams) write into
a fresh folder under the session's checkpoint dir and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.operators import audit as A
from phasewise.operators import comparable as C
from phasewise.operators import filters as FL
from phasewise.operators import insights as IN
from phasewise.operators import reports as R
from phasewise.operators import sketches as SK
from phasewise.operators.children import CHILD_BUILDERS
from phasewise.operators.eligibility import criteria
from phasewise.operators.flatten import date_columns, study_columns, text_columns
from phasewise.operators.requests import answer_requests
from phasewise.operators.versions import all_versions, study_rows
from phasewise.plans import dashboards as D
from phasewise.plans import extract as X
from phasewise.plans.answers import dashboard_answers as dashboard_answers_of
from phasewise.plans.load import NOT_NDJSON, SKIPPED, file_outcomes, files_to_read, load_files, load_page_folder
from phasewise.plans.model import FullLoad, Landing, StoredTables, as_timestamp
from phasewise.plans.refresh import study_changes
from phasewise.plans.warehouse import Warehouse
from phasewise.plans.workspace import job_folder
from phasewise.schemas import DATA_TABLES, DOCUMENT_DDL, table_schema
from phasewise.sources import landing as LS
from phasewise.sources import ndjson as NJ
from phasewise.sources import pages as P
from phasewise.sources.recovery import recovered_records, with_gain
from phasewise.streaming.ingest import start_ingest
from phasewise.streaming.quarantine import start_quarantine
from phasewise.streaming.status import start_status_counts

Stamp = dt.datetime | str | None


def _filters(year=None, healthy_volunteers=None, multicountry=False, country=None) -> FL.DurationFilters:
    return FL.DurationFilters(year, healthy_volunteers, bool(multicountry), country)


# -- landing and scanning ---------------------------------------------------

def ndjson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed line: blank and malformed lines skipped, repeats kept."""
    return NJ.ndjson_scan(Landing(spark, data_dir).lines)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back."""
    path = f"{job_folder(spark, 'quarantine')}/rejected_lines"
    return D.materialize(NJ.rejected_records(Landing(spark, data_dir).lines), path)


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that carry a non-empty study id (repeats kept)."""
    return NJ.valid_records(Landing(spark, data_dir).lines)


def landing_files(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX,
                  run_id: str | None = None) -> DataFrame:
    """Listed page files under a prefix or one run, in key order; none is an error."""
    return LS.landing_files(Landing(spark, data_dir).listing, prefix, run_id)


def pending_files(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX,
                  force: bool = False) -> DataFrame:
    """Listed page files not yet in the ledger (all of them when forced)."""
    land = Landing(spark, data_dir)
    files = LS.landing_files(land.listing, prefix).select("object_key")
    if not force:
        files = files.join(land.ledger.select(F.col("source_key").alias("object_key")), "object_key",
                           "left_anti")
    return files.orderBy("object_key")


def load_summary(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX,
                 force: bool = False) -> DataFrame:
    """Per page file: loaded with its count of distinct ids, or skipped as ledgered or empty."""
    land = Landing(spark, data_dir)
    files = LS.landing_files(land.listing, prefix).select("object_key")
    scan = NJ.classify_lines(LS.lines_of(land.lines, files_to_read(files, land.ledger, force)))
    return file_outcomes(files, land.ledger, scan, force).select(
        "object_key", "status", "reason",
        F.coalesce(F.col("studies_upserted"), F.lit(0)).cast("int").alias("studies_upserted"),
    ).orderBy("object_key")


def landing_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: files, lines, and lines that are blank, malformed, id-less or valid."""
    return A.landing_run_summary(Landing(spark, data_dir).lines).orderBy("run_id")


def duplicate_ids_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several records in one file, and how many distinct texts they have."""
    return A.duplicate_ids_in_file(Landing(spark, data_dir).lines)


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing, notifications and ledger side by side for every known object key."""
    land = Landing(spark, data_dir)
    return A.arrival_reconciliation(land.listing, land.events, land.ledger)


def unprocessed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notified page files that exist but are not in the ledger yet."""
    land = Landing(spark, data_dir)
    return A.unprocessed_arrivals(land.listing, land.events, land.ledger)


def run_manifest(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One manifest per landed run, written under the job folder and read back."""
    land = Landing(spark, data_dir)
    manifests = X.run_manifests(land.listing, land.lines, run_id=run_id)
    return X.write_manifests(manifests, f"{job_folder(spark, 'manifests')}/runs")


# -- records and columns ----------------------------------------------------

def _valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Landing(spark, data_dir).lines
    return NJ.classify_lines(lines, DOCUMENT_DDL).filter(F.col("status") == NJ.VALID)


def flatten_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record projected to the 44 study columns."""
    docs = _valid_documents(spark, data_dir)
    return docs.select("source_key", "line_no", "nct_id", *study_columns(F.col("doc")))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven registry dates of every valid record, normalised."""
    docs = _valid_documents(spark, data_dir)
    return docs.select("source_key", "line_no", *date_columns(F.col("doc")))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary, description and eligibility texts of every valid record, stripped."""
    docs = _valid_documents(spark, data_dir)
    return docs.select("source_key", "line_no", *text_columns(F.col("doc")))


def study_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from start to completion of every current study (may be NULL or negative)."""
    return FullLoad(Landing(spark, data_dir), listed=False).studies.select("nct_id", "start_end")


def cohort_filter(spark: SparkSession, data_dir: str, phase: str = X.DEFAULT_PHASE,
                  start_year: str | None = None) -> DataFrame:
    """Current studies listing a phase, optionally starting on or after a year."""
    docs = FullLoad(Landing(spark, data_dir), listed=False).documents
    return X.cohort(docs, phase, start_year).select("nct_id")


# -- child tables of the full load ------------------------------------------

def _child(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return FullLoad(Landing(spark, data_dir)).child(name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` rows of every current study (full load)."
    return job


study_phases = _child("study_phases")
study_conditions = _child("study_conditions")
study_interventions = _child("study_interventions")
study_outcomes = _child("study_outcomes")
study_locations = _child("study_locations")
study_sponsors = _child("study_sponsors")
condition_mesh_terms = _child("condition_mesh_terms")
intervention_mesh_terms = _child("intervention_mesh_terms")


# -- loads ------------------------------------------------------------------

def _warehouse(spark: SparkSession, data_dir: str, job: str, seeded: bool = True,
               root: str | None = None) -> Warehouse:
    """The warehouse a load writes: ``root`` when given (kept across runs;
    its first load starts from the ledger left by earlier loads), else a new
    one in the job's folder."""
    land = Landing(spark, data_dir)
    return Warehouse(spark, root or f"{job_folder(spark, job)}/warehouse", land.ledger if seeded else None)


def _summary_row(spark: SparkSession, summary, run_id: str | None = None) -> DataFrame:
    cols = [summary.files_processed, summary.files_skipped, summary.studies_upserted]
    if run_id is None:
        return spark.createDataFrame([tuple(cols)],
                                     "files_processed bigint, files_skipped bigint, studies_upserted bigint")
    return spark.createDataFrame([(run_id, *cols)],
                                 "run_id string, files_processed bigint, files_skipped bigint,"
                                 " studies_upserted bigint")


def _load(warehouse: Warehouse, land: Landing, prefix: str, run_id: str | None, force: bool,
          load_ts: Stamp, after_write=None):
    files = LS.landing_files(land.listing, prefix, run_id).select("object_key")
    return load_files(warehouse, files, land.lines, force=force, load_ts=as_timestamp(load_ts),
                      after_write=after_write)


def load_all(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX, force: bool = False,
             load_ts: Stamp = None, warehouse: str | None = None) -> DataFrame:
    """Incremental load of every pending page (into ``warehouse`` when given)."""
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, data_dir, "load_all", root=warehouse)
    summary, _ = _load(wh, land, prefix, None, force, load_ts)
    return _summary_row(spark, summary)


def force_reload_all(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX,
                     load_ts: Stamp = None, warehouse: str | None = None) -> DataFrame:
    """Reload every page whatever the ledger says."""
    return load_all(spark, data_dir, prefix, True, load_ts, warehouse)


def _first_run(land: Landing, prefix: str) -> str:
    first = LS.landing_files(land.listing, prefix).agg(F.min("object_key")).first()[0]
    return first[len(LS.normalize_prefix(prefix)):].split("/", 1)[0]


def load_run(spark: SparkSession, data_dir: str, run_id: str | None = None,
             prefix: str = LS.DEFAULT_PREFIX, force: bool = False, load_ts: Stamp = None,
             warehouse: str | None = None) -> DataFrame:
    """Load one run (default: the earliest landed run)."""
    land = Landing(spark, data_dir)
    run_id = run_id or _first_run(land, prefix)
    wh = _warehouse(spark, data_dir, "load_run", root=warehouse)
    summary, _ = _load(wh, land, prefix, run_id, force, load_ts)
    return _summary_row(spark, summary, run_id)


def load_file(spark: SparkSession, data_dir: str, object_key: str | None = None, force: bool = False,
              load_ts: Stamp = None, warehouse: str | None = None) -> DataFrame:
    """Load one object key (default: the first listed page)."""
    land = Landing(spark, data_dir)
    key = object_key or LS.landing_files(land.listing).agg(F.min("object_key")).first()[0]
    schema = "object_key string, status string, reason string, studies_upserted int"
    if not key.endswith(LS.PAGE_SUFFIX):
        return spark.createDataFrame([(key, SKIPPED, NOT_NDJSON, None)], schema)
    wh = _warehouse(spark, data_dir, "load_file", root=warehouse)
    files = spark.createDataFrame([(key,)], "object_key string")
    _, outcomes = load_files(wh, files, land.lines, force=force, load_ts=as_timestamp(load_ts))
    return outcomes.select("object_key", "status", "reason", "studies_upserted")


def warehouse_tables(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the warehouse tables if absent (a second call changes nothing)
    and describe them: name, column definitions and rows."""
    wh = _warehouse(spark, data_dir, "tables", root=warehouse)
    snapshot = wh.create_tables()
    names = [*DATA_TABLES, "rejected_lines", "processed_files"]
    rows = [(name, wh.table(name, snapshot).schema.simpleString(), wh.table(name, snapshot).count())
            for name in names]
    return spark.createDataFrame(rows, "table_name string, columns string, row_count bigint")


def full_warehouse(spark: SparkSession, data_dir: str, load_ts: Stamp = None, seeded: bool = True) -> Warehouse:
    """A warehouse holding a forced load of every landed page."""
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, data_dir, "full_load", seeded)
    _load(wh, land, LS.DEFAULT_PREFIX, None, True, load_ts)
    return wh


def upsert_studies(spark: SparkSession, data_dir: str, load_ts: Stamp = None) -> DataFrame:
    """The studies table after loading every page, in key order, into an empty warehouse."""
    return full_warehouse(spark, data_dir, load_ts, seeded=False).table("studies")


def replace_children(spark: SparkSession, data_dir: str, load_ts: Stamp = None) -> DataFrame:
    """Child rows per table and study after a full load, each from the study's winning record."""
    wh = full_warehouse(spark, data_dir, load_ts, seeded=False)
    counts = [wh.table(name).groupBy("nct_id").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "nct_id", "row_count") for name in CHILD_BUILDERS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def file_ledger(spark: SparkSession, data_dir: str, force: bool = False, load_ts: Stamp = None) -> DataFrame:
    """The file ledger after an incremental load that starts from the ledger left by earlier loads."""
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, data_dir, "file_ledger")
    _load(wh, land, LS.DEFAULT_PREFIX, None, force, load_ts)
    return wh.table("processed_files")


def integrity_audit(spark: SparkSession, data_dir: str, load_ts: Stamp = None) -> DataFrame:
    """Key, not-null, foreign-key and id-length violations of a fully loaded warehouse."""
    wh = full_warehouse(spark, data_dir, load_ts)
    tables = {name: wh.table(name) for name in [*DATA_TABLES, "processed_files"]}
    return A.integrity_audit(tables)


class _Interrupted(RuntimeError):
    pass


def resume_interrupted_load(spark: SparkSession, data_dir: str, stop_after: str = DATA_TABLES[-1],
                            load_ts: Stamp = None) -> DataFrame:
    """Stop a load right after writing ``stop_after`` (before its ledger and
    commit), start it again, and report the finished warehouse's row counts."""
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, data_dir, "resume")

    def stop(name: str) -> None:
        if name == stop_after:
            raise _Interrupted(name)

    try:
        _load(wh, land, LS.DEFAULT_PREFIX, None, False, load_ts, after_write=stop)
    except _Interrupted:
        pass
    _load(wh, land, LS.DEFAULT_PREFIX, None, False, load_ts)
    names = [*DATA_TABLES, "processed_files"]
    rows = [(name, wh.table(name).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- streams ----------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table as a stream of its files, whether it is one file or a folder of part files."""
    schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    # A pattern, because a stream cannot start from the path of a single file.
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{table}.parque[t]")


def stream_ingest(spark: SparkSession, data_dir: str, load_ts: Stamp = None) -> DataFrame:
    """Drain the notification stream into a warehouse seeded with the ledger."""
    land = Landing(spark, data_dir)
    folder = job_folder(spark, "stream_ingest")
    wh = Warehouse(spark, f"{folder}/warehouse", land.ledger)
    events = _stream_of(spark, data_dir, "arrival_events")
    start_ingest(events, wh, land.listing, P.table_reader(land.lines), f"{folder}/checkpoint",
                 as_timestamp(load_ts)).awaitTermination()
    return wh.table("arrival_outcomes").select("object_key", "status", "reason", "studies_upserted")


def stream_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines quarantined while the landed lines stream in, then read back."""
    folder = job_folder(spark, "stream_quarantine")
    lines = _stream_of(spark, data_dir, "registry_lines")
    start_quarantine(lines, f"{folder}/rejected_lines", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(table_schema("rejected_lines")).parquet(f"{folder}/rejected_lines")


def stream_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies per status kept current while the landed lines stream in."""
    folder = job_folder(spark, "stream_status")
    counts = Warehouse(spark, f"{folder}/counts")
    lines = _stream_of(spark, data_dir, "registry_lines")
    start_status_counts(lines, counts, f"{folder}/checkpoint").awaitTermination()
    return counts.table("status_counts").orderBy(F.desc("value"), "label")


# -- extracts and exports ---------------------------------------------------

def paged_ndjson_export(spark: SparkSession, data_dir: str, page_size: int = X.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Export every current document as paged NDJSON and read the pages back."""
    docs = FullLoad(Landing(spark, data_dir), listed=False).documents
    run_dir = f"{job_folder(spark, 'export')}/run"
    X.paged_ndjson_export(X.export_documents(docs), run_dir, page_size)
    back = NJ.classify_lines(P.read_pages(spark, run_dir))
    return back.filter(F.col("status") != NJ.BLANK).select("nct_id", F.col("record").alias("document"))


def extract_cohort_run(spark: SparkSession, data_dir: str, run_id: str = "cohort",
                       start_year: str | None = None, page_size: int = X.DEFAULT_PAGE_SIZE,
                       completed_at: dt.datetime | None = None) -> DataFrame:
    """Land the current Phase 1 cohort as a new run of NDJSON pages; returns its manifest."""
    root = f"{job_folder(spark, 'extract')}/landing"
    return X.extract_cohort_run(Landing(spark, data_dir).lines, root, run_id, start_year=start_year,
                                page_size=page_size, completed_at=completed_at)


def cohort_warehouse(spark: SparkSession, data_dir: str, run_id: str = "cohort", start_year: str | None = None,
                     page_size: int = X.DEFAULT_PAGE_SIZE, load_ts: Stamp = None) -> DataFrame:
    """Write the current Phase 1 cohort as page files, load a new warehouse from these files alone,
    and return its studies with their number of rows in each child table."""
    folder = job_folder(spark, "cohort")
    X.extract_cohort_run(Landing(spark, data_dir).lines, f"{folder}/landing", run_id, start_year=start_year, page_size=page_size)
    wh = Warehouse(spark, f"{folder}/warehouse")
    load_page_folder(wh, f"{folder}/landing/{LS.run_prefix(None, run_id)}", load_ts=as_timestamp(load_ts))
    loaded = wh.current()
    studies = wh.table("studies", loaded).select("nct_id", "overall_status", "start_date", "start_end")
    return IN.rows_per_study(studies, {name: wh.table(name, loaded) for name in CHILD_BUILDERS})


# -- filters and portfolio reports over the full load -----------------------

def _full(spark: SparkSession, data_dir: str, warehouse: str | None = None):
    """The tables a report reads: those of a loaded warehouse when its folder
    is given (the way to serve dashboards), else the tables a full load of
    the landing area in ``data_dir`` would produce, built on the fly."""
    if warehouse:
        return StoredTables(Warehouse(spark, warehouse))
    return FullLoad(Landing(spark, data_dir))


def filter_completed(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Completed studies with a known, non-negative duration."""
    return FL.completed(_full(spark, data_dir, warehouse).studies).select("nct_id", "start_end")


def filter_completion_year(spark: SparkSession, data_dir: str, year: int | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Completed studies that completed in a given year (all when unset)."""
    pop = FL.completed(_full(spark, data_dir, warehouse).studies)
    return FL.completion_in_year(pop, year).select("nct_id")


def filter_healthy_volunteers(spark: SparkSession, data_dir: str,
                              healthy_volunteers: bool | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Completed studies by whether they accept healthy volunteers (all when unset)."""
    pop = FL.completed(_full(spark, data_dir, warehouse).studies)
    return FL.healthy_volunteers_is(pop, healthy_volunteers).select("nct_id")


def filter_geography(spark: SparkSession, data_dir: str, multicountry: bool = False,
                     country: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Completed studies with sites in several countries, or with a site in one country."""
    fl = _full(spark, data_dir, warehouse)
    return FL.geography(FL.completed(fl.studies), fl.sites, multicountry, country).select("nct_id")


def filter_country(spark: SparkSession, data_dir: str, country: str | None = None,
                   warehouse: str | None = None) -> DataFrame:
    """Completed studies with a site in ``country`` (default: the first country choice)."""
    fl = _full(spark, data_dir, warehouse)
    if country is None:
        first = R.countries_completed(fl.studies, fl.sites).first()
        country = first["label"] if first else ""
    return FL.with_site_in(FL.completed(fl.studies), fl.sites, country).select("nct_id")


def filter_multicountry(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Completed studies with sites in more than one known country."""
    fl = _full(spark, data_dir, warehouse)
    return FL.multicountry(FL.completed(fl.studies), fl.sites).select("nct_id")


def study_country_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct known site countries of every current study (0 without sites)."""
    fl = _full(spark, data_dir, warehouse)
    return FL.country_counts(fl.studies, fl.sites)


def countries_completed(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sorted country choices: countries where completed studies have sites."""
    fl = _full(spark, data_dir, warehouse)
    return R.countries_completed(fl.studies, fl.sites)


def summary_stats(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Portfolio totals: studies, five status counts and three flag counts."""
    return R.summary_stats(_full(spark, data_dir, warehouse).studies)


def status_breakdown(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Studies per overall status, largest first."""
    return R.status_breakdown(_full(spark, data_dir, warehouse).studies)


def studies_by_year(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Studies per start year from 1990 to 2030."""
    return R.studies_by_year(_full(spark, data_dir, warehouse).studies)


def sponsor_class(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Studies per lead sponsor class; a missing class shows as UNKNOWN."""
    return R.sponsor_class(_full(spark, data_dir, warehouse).studies)


def fda_regulated(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Studies regulated as a drug by the US regulator against those that are not."""
    return R.fda_regulated(_full(spark, data_dir, warehouse).studies)


def intervention_types(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Intervention rows per type; a missing type shows as UNKNOWN."""
    return R.intervention_types(_full(spark, data_dir, warehouse).child("study_interventions"))


def enrollment_distribution(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Studies per enrollment size bucket, smallest first."""
    return R.enrollment_distribution(_full(spark, data_dir, warehouse).studies)


def top_conditions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The fifteen most frequent condition names."""
    return R.top_conditions(_full(spark, data_dir, warehouse).child("study_conditions"))


def top_countries(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The fifteen countries with the most distinct studies having a site there."""
    return R.top_countries(_full(spark, data_dir, warehouse).sites)


def recent_studies(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The 25 studies with the latest start dates."""
    return R.recent_studies(_full(spark, data_dir, warehouse).studies)


# -- duration reports -------------------------------------------------------

def _duration(report):
    def job(spark: SparkSession, data_dir: str, year: int | None = None,
            healthy_volunteers: bool | None = None, multicountry: bool = False,
            country: str | None = None, warehouse: str | None = None) -> DataFrame:
        fl = _full(spark, data_dir, warehouse)
        return report(fl.studies, fl.sites, _filters(year, healthy_volunteers, multicountry, country))
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


duration_summary = _duration(R.duration_summary)
duration_histogram = _duration(R.duration_histogram)
duration_by_year = _duration(R.duration_by_year)
duration_by_sponsor = _duration(R.duration_by_sponsor)
duration_studies = _duration(R.duration_studies)
duration_share_of_max = _duration(R.duration_share_of_max)


def duration_quantiles_approx(spark: SparkSession, data_dir: str, year: int | None = None,
                              healthy_volunteers: bool | None = None, multicountry: bool = False,
                              country: str | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Approximate duration quantiles of the filtered completed population."""
    fl = _full(spark, data_dir, warehouse)
    pop = FL.duration_population(fl.studies, fl.sites,
                                 _filters(year, healthy_volunteers, multicountry, country))
    return SK.duration_quantiles(pop)


def duration_summary_by_country(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Duration summary for every country choice at once."""
    fl = _full(spark, data_dir, warehouse)
    return D.duration_summary_by_country(fl.studies, fl.sites)


def request_duration_summaries(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Duration summary for every distinct filter set users requested."""
    fl = _full(spark, data_dir, warehouse)
    return D.request_duration_summaries(Landing(spark, data_dir).requests, fl.studies, fl.sites)


def dashboard_answers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full answers to every distinct dashboard request, from stored tables: those of ``warehouse``
    when given, else those of a full load done first."""
    wh = Warehouse(spark, warehouse) if warehouse else full_warehouse(spark, data_dir, seeded=False)
    stored = StoredTables(wh)
    children = {name: stored.child(name) for name in ["study_conditions", "study_locations", "study_interventions"]}
    return dashboard_answers_of(Landing(spark, data_dir).requests, stored.studies, children)


def answer_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged dashboard requests decoded as the endpoint answers them."""
    return answer_requests(Landing(spark, data_dir).requests)


def _materialized_full_load(spark: SparkSession, data_dir: str, folder: str,
                            children: list[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    fl = _full(spark, data_dir)
    docs = D.materialize(fl.documents.select("nct_id", "doc"), f"{folder}/documents")
    studies = D.materialize(study_rows(docs, fl.load_ts), f"{folder}/studies")
    tables = {name: D.materialize(CHILD_BUILDERS[name](docs), f"{folder}/{name}") for name in children}
    return studies, tables


def overview_dashboard(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the eleven portfolio reports and publish each as JSON.

    With ``warehouse`` the reports read that loaded warehouse; otherwise the
    landing area is loaded on the fly into the job's folder first."""
    folder = job_folder(spark, "overview")
    children = ["study_conditions", "study_locations", "study_interventions"]
    if warehouse:
        stored = StoredTables(Warehouse(spark, warehouse))
        studies, tables = stored.studies, {name: stored.child(name) for name in children}
    else:
        studies, tables = _materialized_full_load(spark, data_dir, f"{folder}/tables", children)
    return D.publish(D.overview_reports(studies, tables), f"{folder}/results")


def duration_dashboard(spark: SparkSession, data_dir: str, year: int | None = None,
                       healthy_volunteers: bool | None = None, multicountry: bool = False,
                       country: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Run the five duration reports for one filter set and publish each as JSON
    (over ``warehouse`` when given, else over an on-the-fly load)."""
    folder = job_folder(spark, "duration")
    if warehouse:
        stored = StoredTables(Warehouse(spark, warehouse))
        studies, tables = stored.studies, {"study_locations": stored.locations}
    else:
        studies, tables = _materialized_full_load(spark, data_dir, f"{folder}/tables", ["study_locations"])
    reports = D.duration_reports(studies, tables["study_locations"],
                                 _filters(year, healthy_volunteers, multicountry, country))
    return D.publish(reports, f"{folder}/results")


# -- version history and sketches -------------------------------------------

def version_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies whose current row is older than a version already landed."""
    return A.version_rollbacks(_full(spark, data_dir).lines)


def distinct_studies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct study ids over all landed lines."""
    valid = NJ.valid_records(Landing(spark, data_dir).lines)
    return SK.distinct_ids(valid)


def country_study_counts_approx(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate distinct studies per country, for every country."""
    return SK.country_study_counts(_full(spark, data_dir, warehouse).sites)


def top_conditions_approx(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate most frequent condition names, in one pass."""
    return SK.heavy_hitters(_full(spark, data_dir, warehouse).child("study_conditions"), "condition_name")


# -- findings across tables and versions --------------------------------------

def site_rankings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """All sites ranked by the number of studies they take part in."""
    return IN.site_rankings(_full(spark, data_dir, warehouse).child("study_locations"))


def treatments_by_condition(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Interventions studied for each condition, with studies and median duration."""
    fl = _full(spark, data_dir, warehouse)
    return IN.treatments_by_condition(FL.completed(fl.studies), fl.child("condition_mesh_terms"),
                                     fl.child("intervention_mesh_terms"))


def comparable_studies(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The ten completed studies most like each study by their headings, and how long those took."""
    fl = _full(spark, data_dir, warehouse)
    headings = C.study_headings(fl.child("condition_mesh_terms"), fl.child("intervention_mesh_terms"))
    path = f"{job_folder(spark, 'comparable-studies')}/headings"
    return C.comparable_studies(D.materialize(headings, path), FL.completed(fl.studies))


def study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each study's status, completion date and enrollment changed from load to load."""
    versions = all_versions(_full(spark, data_dir).lines)
    flat = versions.select("nct_id", "source_key", "line_no", "last_update_post_date", "line_hash",
                           F.struct(*study_columns(F.col("doc"))).alias("study"))
    return IN.study_history(flat.select("*", *[f"study.{c}" for c in IN.TRACKED]).drop("study"))


def study_eligibility(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per inclusion or exclusion criterion of every current study."""
    return criteria(_full(spark, data_dir, warehouse).studies)


def running_studies(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """How many studies run in each month, in total and per country."""
    fl = _full(spark, data_dir, warehouse)
    return IN.running_studies(fl.studies, fl.sites)


def spelling_variants(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Values that reports count apart only for case or white space, with the spelling to keep."""
    fl = _full(spark, data_dir, warehouse)
    return IN.spelling_variants({"nct_id": fl.studies, "overall_status": fl.studies, "lead_sponsor_name": fl.studies,
                                 "condition_name": fl.child("study_conditions"), "country": fl.child("study_locations")})


def recover_rejected_lines(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Study records still whole inside rejected lines, written as NDJSON, with what loading them would add."""
    rejected = NJ.rejected_records(Landing(spark, data_dir).lines)
    folder = job_folder(spark, "recovered")
    found = D.materialize(recovered_records(rejected), f"{folder}/found")
    found.select("record").write.text(f"{folder}/records")
    return with_gain(found.drop("record"), _full(spark, data_dir, warehouse).studies)


def weekly_refresh(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX, load_ts: Stamp = None,
                   warehouse: str | None = None) -> DataFrame:
    """Load the pending pages into a standing warehouse and report what changed in each study they hold.

    Without ``warehouse``, a standing one is first made from the pages that the
    ledger lists, as if loaded a week before.
    """
    land, now = Landing(spark, data_dir), as_timestamp(load_ts)
    pages = LS.landing_files(land.listing, prefix).select("object_key")
    wh = _warehouse(spark, data_dir, "weekly", root=warehouse)
    if wh.current() is None:
        ledgered = pages.join(land.ledger.select(F.col("source_key").alias("object_key")), "object_key", "left_semi")
        load_files(wh, ledgered, land.lines, force=True, load_ts=now - F.expr("INTERVAL 7 DAYS"),
                   keep_ledger_entries=True)
    before = wh.current()
    load_files(wh, pages, land.lines, force=False, load_ts=now)
    changes = D.materialize(study_changes(wh, before, wh.current()), f"{job_folder(spark, 'changes')}/studies")
    wh.retire_superseded()
    return changes


def reload_stale_pages(spark: SparkSession, data_dir: str, prefix: str = LS.DEFAULT_PREFIX,
                       load_ts: Stamp = None, warehouse: str | None = None) -> DataFrame:
    """Load again exactly the ledgered pages that were uploaded anew after their load."""
    land = Landing(spark, data_dir)
    wh = _warehouse(spark, data_dir, "reload_stale", root=warehouse)
    ledger = wh.table("processed_files").select(
        F.col("source_key").alias("object_key"), F.col("processed_at").alias("previous_load"),
        F.col("studies_upserted").alias("previous_count"))
    stale = D.materialize(
        LS.page_files(land.listing, prefix).join(land.listing.select("object_key", "last_modified"), "object_key")
        .join(ledger, "object_key").filter("previous_load < last_modified")
        .select("object_key", "last_modified", "previous_load", "previous_count"),
        f"{job_folder(spark, 'stale')}/pages")
    if stale.isEmpty():
        return stale.selectExpr("*", "string(null) AS status", "string(null) AS reason", "int(null) AS studies_upserted")
    _, outcomes = load_files(wh, stale.select("object_key"), land.lines, force=True, load_ts=as_timestamp(load_ts))
    return stale.join(outcomes, "object_key").orderBy("object_key")


# -- operational checks -----------------------------------------------------

def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger entry checked against the landing area as it is today."""
    land = Landing(spark, data_dir)
    return A.ledger_drift(land.ledger, land.listing, land.lines)


def notification_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day received: notification deliveries and their delays."""
    return A.notification_latency(Landing(spark, data_dir).events)


def sponsor_portfolio(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per lead sponsor: studies, completed studies and median duration."""
    return R.sponsor_portfolio(_full(spark, data_dir, warehouse).studies)
