"""Landing runs: exporting documents as paged NDJSON and describing runs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.dates import registry_date
from phasewise.functions.text import strip_text
from phasewise.operators.versions import current_documents
from phasewise.sources.landing import DEFAULT_PREFIX, PAGE_SUFFIX, normalize_prefix
from phasewise.sources.pages import write_pages

DEFAULT_PAGE_SIZE = 1000
DEFAULT_PHASE = "PHASE1"

# Manifests keep timestamps to the microsecond.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

MANIFEST_COLUMNS = ["run_timestamp", "phase_filter", "start_year_filter", "total_pages",
                    "total_records_fetched", "files", "completed_at"]
MANIFEST_DDL = (
    "run_timestamp STRING, phase_filter STRING, start_year_filter STRING, total_pages BIGINT,"
    " total_records_fetched BIGINT, files ARRAY<STRING>, completed_at TIMESTAMP"
)


class EmptyCohort(RuntimeError):
    """Raised when an extract selects no study."""


class UnknownRun(RuntimeError):
    """Raised when a run has no page file."""


def accepted_start_year(start_year: str | int | None) -> int | None:
    """A start year filter applies only when it reads as an integer from 1900 to 2100."""
    if start_year is None:
        return None
    text = str(start_year).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    year = int(text)
    return year if 1900 <= year <= 2100 else None


def cohort(documents: DataFrame, phase: str = DEFAULT_PHASE, start_year: str | int | None = None) -> DataFrame:
    """Current documents of studies listing ``phase`` exactly (optionally
    starting on or after 1 January of ``start_year``)."""
    status = F.col("doc.protocolSection.statusModule")
    phases = F.col("doc.protocolSection.designModule.phases")
    kept = documents.filter(F.coalesce(F.array_contains(phases, F.lit(phase)), F.lit(False)))
    year = accepted_start_year(start_year)
    if year is not None:
        start = registry_date(status.getField("startDateStruct").getField("date"))
        kept = kept.filter(start >= F.lit(dt.date(year, 1, 1)))
    return kept


def paged_ndjson_export(documents: DataFrame, run_dir: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Write one JSON text per line (column ``document``) into pages of at most ``page_size`` lines
    under ``run_dir``, and return the written pages with their numbers of records.

    No page is empty, and no document means no page.
    """
    index = f"{run_dir}/_pages"
    write_pages(documents, run_dir, page_size).write.parquet(index)
    return documents.sparkSession.read.schema("page string, records long").parquet(index)


def export_documents(documents: DataFrame) -> DataFrame:
    """Current documents as (nct_id, document): the record's own JSON text, so
    every field is kept, including fields the warehouse does not read."""
    return documents.select("nct_id", strip_text(F.col("line")).alias("document"))


def extract_cohort_run(
    lines: DataFrame,
    landing_root: str,
    run_id: str,
    *,
    start_year: str | int | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    completed_at: dt.datetime | None = None,
    phase: str = DEFAULT_PHASE,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Land the current Phase 1 cohort as a new run of NDJSON pages with a manifest.

    The cohort is the winning record of every study over all landed page
    files.  Fails when the cohort is empty.  Returns the manifest row.
    """
    docs = current_documents(lines.filter(F.col("source_key").endswith(PAGE_SUFFIX)))
    run_key = f"{normalize_prefix(prefix)}{run_id}"
    run_dir = f"{landing_root.rstrip('/')}/{run_key}"
    pages = paged_ndjson_export(export_documents(cohort(docs, phase, start_year)), run_dir, page_size)
    year = accepted_start_year(start_year)
    manifest = pages.agg(
        F.lit(run_id).alias("run_timestamp"), F.lit(phase).alias("phase_filter"),
        F.lit(None if year is None else str(year)).cast("string").alias("start_year_filter"),
        F.count(F.lit(1)).alias("total_pages"), F.coalesce(F.sum("records"), F.lit(0)).alias("total_records_fetched"),
        F.sort_array(F.collect_list(F.concat(F.lit(f"{run_key}/"), "page"))).alias("files"),
        F.lit(completed_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("completed_at"))
    if manifest.first()["total_pages"] == 0:
        raise EmptyCohort(f"no {phase} study to extract for run {run_id}")
    manifest.coalesce(1).write.options(**JSON_OPTIONS).json(f"{run_dir}/_manifest")
    return manifest


def run_manifests(listing: DataFrame, lines: DataFrame, prefix: str = DEFAULT_PREFIX,
                  phase: str = DEFAULT_PHASE, run_id: str | None = None) -> DataFrame:
    """One manifest per landed run directory holding at least one page file."""
    base = normalize_prefix(prefix)
    pages = listing.filter(F.col("object_key").startswith(base) & F.col("object_key").endswith(PAGE_SUFFIX))
    pages = pages.withColumn("run_timestamp", F.split(F.substring(F.col("object_key"), len(base) + 1, 1 << 30),
                                                      "/").getItem(0)) \
        .filter(F.instr(F.substring(F.col("object_key"), len(base) + 1, 1 << 30), "/") > 0)
    if run_id is not None:
        pages = pages.filter(F.col("run_timestamp") == run_id)
    records = (
        lines.join(pages.select(F.col("object_key").alias("source_key")), "source_key", "left_semi")
        .filter(strip_text(F.col("line")) != "")
        .groupBy(F.col("source_key").alias("object_key"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    out = (
        pages.join(records, "object_key", "left")
        .groupBy("run_timestamp")
        .agg(
            F.sort_array(F.collect_list("object_key")).alias("files"),
            F.count(F.lit(1)).alias("total_pages"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("total_records_fetched"),
            F.max("last_modified").alias("completed_at"),
        )
        .select(
            "run_timestamp", F.lit(phase).alias("phase_filter"),
            F.lit(None).cast("string").alias("start_year_filter"),
            F.col("total_pages").cast("bigint"), F.col("total_records_fetched").cast("bigint"),
            "files", F.col("completed_at").cast("timestamp"),
        )
    )
    if run_id is not None and out.isEmpty():
        raise UnknownRun(f"run {run_id} has no page file under {base}")
    return out


def write_manifests(manifests: DataFrame, out_dir: str) -> DataFrame:
    """Write one manifest per run (``run_timestamp=<run>/``) and read them back."""
    manifests.write.partitionBy("run_timestamp").options(**JSON_OPTIONS).json(out_dir)
    return manifests.sparkSession.read.schema(MANIFEST_DDL).options(**JSON_OPTIONS).json(out_dir) \
        .select(*MANIFEST_COLUMNS)
