"""Loading landed pages into the warehouse.

A load handles a set of files as one batch, which gives the same tables as
loading them one at a time in order: for every id the record of the file
loaded last wins, so the batch picks one winning record per id before any
child row is built, and rows of older versions never mix in.

Steps, each a distributed job reading the previous step's output:

1. classify the lines (strict JSON, study id) of the files that are not in the
   ledger, or of all files when forced, and stage the result;
2. decide each file's outcome from the ledger and its records;
3. pick the winning record per id among the files to load, parse it once and
   stage the documents in the layout of the stored tables;
4. upsert ``studies`` (the batch replaces every column of an id, the first
   load time is kept) and replace the eight child tables' rows of every
   loaded id, in the partitions that hold these ids;
5. quarantine malformed and id-less lines;
6. write the file ledger, and only then commit the snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.operators.children import CHILD_BUILDERS
from phasewise.operators.versions import pick_winners, study_rows, with_documents
from phasewise.plans.warehouse import SnapshotWriter, Warehouse
from phasewise.sources.landing import PAGE_SUFFIX
from phasewise.sources.ndjson import MALFORMED, MISSING_ID, VALID, classify_lines
from phasewise.sources.pages import read_pages

OK = "ok"
SKIPPED = "skipped"
ALREADY_PROCESSED = "Already processed"
EMPTY_FILE = "Empty file"
NOT_NDJSON = "Not an NDJSON file"
MISSING_OBJECT = "Missing object"


@dataclass(frozen=True)
class LoadSummary:
    files_processed: int
    files_skipped: int
    studies_upserted: int
    files_loaded: int = 0


def file_outcomes(files: DataFrame, ledger: DataFrame, scan: DataFrame, force: bool) -> DataFrame:
    """Outcome of loading each file.

    ``files`` has ``object_key``; ``scan`` is ``classify_lines`` over the lines
    of those to read (see ``files_to_read``).  A file already in the ledger is skipped unless ``force``; a file
    with no record (no lines, or only blank and malformed ones) is skipped as
    empty; any other file loads, counting its distinct valid ids (0 when all
    of its records lack an id).
    """
    stats = scan.groupBy(F.col("source_key").alias("object_key")).agg(
        F.count_if(F.col("status").isin(VALID, MISSING_ID)).alias("records"),
        F.count_distinct(F.when(F.col("status") == VALID, F.col("nct_id"))).alias("ids"),
    )
    ledgered = ledger.select(F.col("source_key").alias("object_key")).distinct() \
        .withColumn("ledgered", F.lit(True))
    joined = files.join(ledgered, "object_key", "left").join(stats, "object_key", "left")
    already = F.lit(False) if force else F.coalesce(F.col("ledgered"), F.lit(False))
    empty = F.coalesce(F.col("records"), F.lit(0)) == 0
    return joined.select(
        *files.columns,
        F.when(already | empty, F.lit(SKIPPED)).otherwise(F.lit(OK)).alias("status"),
        F.when(already, F.lit(ALREADY_PROCESSED)).when(empty, F.lit(EMPTY_FILE)).alias("reason"),
        F.when(~already & ~empty, F.col("ids").cast("int")).alias("studies_upserted"),
    )


def files_to_read(files: DataFrame, ledger: DataFrame, force: bool) -> DataFrame:
    """The files whose lines a load must look at: all when forced, else those not in the ledger."""
    if force:
        return files
    return files.join(ledger.select(F.col("source_key").alias("object_key")), "object_key", "left_anti")


def summarize(outcomes: DataFrame) -> LoadSummary:
    row = outcomes.agg(
        F.count_if(F.coalesce(F.col("reason"), F.lit("")) != ALREADY_PROCESSED).alias("processed"),
        F.count_if(F.col("reason") == ALREADY_PROCESSED).alias("skipped"),
        F.coalesce(F.sum("studies_upserted"), F.lit(0)).alias("upserted"),
        F.count_if(F.col("status") == OK).alias("loaded"),
    ).first()
    return LoadSummary(int(row["processed"]), int(row["skipped"]), int(row["upserted"]), int(row["loaded"]))


def merge_studies(stored: DataFrame | None, docs: DataFrame, load_ts: Column) -> DataFrame:
    """Upsert by ``nct_id``: a row from ``docs`` replaces every column, NULLs too,
    keeps the stored ``created_at`` and sets ``updated_at``; nothing is deleted."""
    incoming = study_rows(docs, load_ts)
    if stored is None:
        return incoming
    first_load = stored.select("nct_id", F.col("created_at").alias("first_load"))
    updated = (incoming.join(first_load, "nct_id", "left")
               .withColumn("created_at", F.coalesce("first_load", "created_at")).drop("first_load"))
    return replace_rows(stored, docs, updated)


def replace_rows(stored: DataFrame | None, docs: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop every stored row of a study in ``docs``, then add the incoming rows."""
    if stored is None:
        return incoming
    return stored.join(docs.select("nct_id"), "nct_id", "left_anti").unionByName(incoming)


def changed_tables(writer: SnapshotWriter, docs: DataFrame, parts: set[str],
                   load_ts: Column) -> dict[str, DataFrame]:
    """The new content of the partitions ``parts`` of ``studies`` and its child tables.

    ``docs`` is staged in the layout of the stored tables, so no row of either side is moved.
    """
    tables = {"studies": merge_studies(writer.stored("studies", parts), docs, load_ts)}
    for name, build in CHILD_BUILDERS.items():
        tables[name] = replace_rows(writer.stored(name, parts), docs, build(docs))
    return tables


def quarantine(writer: SnapshotWriter, touched: DataFrame, rejected: DataFrame) -> bool:
    """Make ``rejected`` the quarantined lines of the ``touched`` files; False if they are so already."""
    if "rejected_lines" not in writer.tables:
        writer.write("rejected_lines", rejected)
        return True
    parts = writer.parts_of(touched, "source_key")
    stored = writer.warehouse.table("rejected_lines", writer.base, parts)
    before = stored.join(touched, "source_key", "left_semi")
    differ = (before.withColumn("n", F.lit(1)).unionByName(rejected.withColumn("n", F.lit(-1)))
              .groupBy("source_key", "line_no", "reason", F.sha2("line", 256)).agg(F.sum("n").alias("n")).where("n <> 0"))
    if differ.isEmpty():
        return False
    writer.write("rejected_lines", stored.join(touched, "source_key", "left_anti").unionByName(rejected), parts)
    return True


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    lines: DataFrame,
    *,
    force: bool,
    load_ts: Column,
    load_order: Column | None = None,
    after_write: Callable[[str], None] | None = None,
    extra_rows: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
    keep_ledger_entries: bool = False,
) -> tuple[LoadSummary, DataFrame]:
    """Load ``files`` (column ``object_key``) as one batch.

    ``lines`` holds the landed lines (``source_key``, ``line_no``, ``line``)
    of at least these files.  Files load in ascending key order unless
    ``load_order`` (a column of ``files``) says otherwise.  Returns the
    summary and the per-file outcomes.  ``after_write`` is called with each
    table name once that table is written.  ``extra_rows`` maps the
    per-file outcomes to rows of further tables published in the same snapshot.
    With ``keep_ledger_entries``, files that are in the ledger keep their entry.
    A load that changes no table writes nothing to the warehouse.
    """
    writer = warehouse.begin()
    try:
        return _load(writer, files, lines, force, load_ts, load_order, after_write or (lambda name: None), extra_rows,
                     keep_ledger_entries)
    finally:
        writer.release()
        writer.discard_staging("scan", "documents")


def _load(writer, files, lines, force, load_ts, load_order, notify, extra_rows,
          keep_ledger_entries) -> tuple[LoadSummary, DataFrame]:
    spark = files.sparkSession
    ledger = writer.warehouse.table("processed_files", writer.base)
    ordered = files.select("object_key", (load_order if load_order is not None
                                          else F.col("object_key")).alias("load_position"))
    keyed = files_to_read(ordered, ledger, force).select(F.col("object_key").alias("source_key"), "load_position")

    scan_path = writer.staging("scan")
    file_lines = lines.select("source_key", "line_no", "line").join(keyed, "source_key", "inner")
    classify_lines(file_lines).select(
        "source_key", "line_no", "line", "load_position", "status", "nct_id", "last_update_post_date"
    ).write.option("compression", "zstd").parquet(scan_path)
    scan = spark.read.parquet(scan_path)

    outcomes_path = writer.staging("outcomes")
    file_outcomes(files.select("object_key"), ledger, scan, force).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    summary = summarize(outcomes)
    changed = False

    if summary.files_loaded > 0:
        loaded = outcomes.filter(F.col("status") == OK).select(F.col("object_key").alias("source_key"))
        batch = scan.join(loaded, "source_key", "left_semi").filter(F.col("status") == VALID)
        winners = pick_winners(batch, F.col("load_position"))
        docs, parts = writer.stage(
            "documents", with_documents(winners.select("nct_id", "source_key", "line_no", "line"))
            .select("nct_id", "doc"), "nct_id")
        tables = changed_tables(writer, docs, parts, load_ts)
        writer.write_all({name: (df, parts) for name, df in tables.items()})
        for name in tables:
            notify(name)
        changed = True

    touched = outcomes.filter(F.col("reason").isNull() | (F.col("reason") == EMPTY_FILE)) \
        .select(F.col("object_key").alias("source_key"))
    rejected = scan.join(touched, "source_key", "left_semi") \
        .filter(F.col("status").isin(MALFORMED, MISSING_ID)) \
        .select("source_key", "line_no", F.col("status").alias("reason"), "line")
    if quarantine(writer, touched, rejected):
        notify("rejected_lines")
        changed = True
    if extra_rows is not None:
        for name, rows in extra_rows(outcomes).items():
            writer.upsert(name, rows)
            notify(name)
            changed = True
    if summary.files_loaded > 0:
        entries = outcomes.filter(F.col("status") == OK).select(
            F.col("object_key").alias("source_key"),
            F.col("studies_upserted").cast("int"),
            load_ts.cast("timestamp").alias("processed_at"),
        )
        if keep_ledger_entries:
            entries = entries.join(ledger.select("source_key"), "source_key", "left_anti")
        writer.upsert("processed_files", entries)
        notify("processed_files")
    if changed:
        writer.commit({"files_processed": summary.files_processed, "files_skipped": summary.files_skipped,
                       "studies_upserted": summary.studies_upserted})
    return summary, outcomes


def load_page_folder(warehouse: Warehouse, run_dir: str, *, force: bool = False,
                     load_ts: Column) -> tuple[LoadSummary, DataFrame]:
    """Load the NDJSON page files found in a folder, such as a run written by an extract.

    File names are the keys of the ledger.  Spark's readers leave out zero-byte
    files, so these have no outcome; blank and malformed lines are passed over
    as in any load.
    """
    pages = (warehouse.spark.read.format("binaryFile").option("pathGlobFilter", f"*{PAGE_SUFFIX}").load(run_dir)
             .select(F.col("_metadata.file_name").alias("object_key")))
    return load_files(warehouse, pages, read_pages(warehouse.spark, run_dir), force=force, load_ts=load_ts)
