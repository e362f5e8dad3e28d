"""Loading page files as object-created notifications arrive.

Each micro-batch of notifications is reduced to its distinct object keys.  Keys that the
stream has handled before are ignored, so duplicates, redeliveries and batches replayed
after a restart change nothing.  The others are loaded in order of their first delivery,
at most ``pages_per_load`` at a time, and a load reads only the pages it was told of.  The
file ledger is shared with batch loads and never bypassed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phasewise.plans.load import ALREADY_PROCESSED, MISSING_OBJECT, NOT_NDJSON, SKIPPED, load_files
from phasewise.plans.warehouse import Warehouse
from phasewise.plans.workspace import job_folder
from phasewise.schemas import table_schema
from phasewise.sources.landing import PAGE_SUFFIX
from phasewise.sources.pages import PageReader

PAGES_PER_LOAD = 1000


def _reason(row) -> str | None:
    """Why a key cannot be loaded, or None."""
    if not row["object_key"].endswith(PAGE_SUFFIX):
        return NOT_NDJSON
    if row["ledgered"]:
        return ALREADY_PROCESSED
    return None if row["listed"] else MISSING_OBJECT


def handle_arrivals(warehouse: Warehouse, listing: DataFrame, read_pages: PageReader, events: DataFrame,
                    load_ts: Column, pages_per_load: int = PAGES_PER_LOAD) -> None:
    """Handle one micro-batch of notifications; handling it again has no effect."""
    spark = warehouse.spark
    arrived = f"{job_folder(spark, 'arrivals')}/keys"
    events.groupBy("object_key").agg(F.min("received_at").alias("first_received_at")).write.parquet(arrived)
    keys = spark.read.parquet(arrived)
    listed = listing.select("object_key", F.lit(True).alias("listed"))
    while True:
        new = keys.join(warehouse.table("arrival_outcomes").select("object_key"), "object_key", "left_anti")
        ledger = warehouse.table("processed_files").select(F.col("source_key").alias("object_key"),
                                                           F.lit(True).alias("ledgered"))
        first = (new.orderBy("first_received_at", "object_key").limit(pages_per_load)
                 .join(listed, "object_key", "left").join(ledger, "object_key", "left").collect())
        if not first:
            return
        skipped = [(r["object_key"], SKIPPED, _reason(r), None, r["first_received_at"]) for r in first if _reason(r)]
        pages = spark.createDataFrame([(r["object_key"], r["first_received_at"]) for r in first if not _reason(r)],
                                      "object_key string, first_received_at timestamp")

        def handled(outcomes: DataFrame) -> dict[str, DataFrame]:
            rows = outcomes.join(pages, "object_key").select(*table_schema("arrival_outcomes").fieldNames())
            return {"arrival_outcomes": rows.unionByName(
                spark.createDataFrame(skipped, table_schema("arrival_outcomes")))}

        load_files(
            warehouse, pages, read_pages([r["object_key"] for r in first if not _reason(r)]), force=False,
            load_ts=load_ts, load_order=F.struct("first_received_at", "object_key"), extra_rows=handled)


def start_ingest(events: DataFrame, warehouse: Warehouse, listing: DataFrame, read_pages: PageReader,
                 checkpoint: str, load_ts: Column, available_now: bool = True,
                 pages_per_load: int = PAGES_PER_LOAD) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of notifications."""
    writer = (
        events.writeStream.foreachBatch(
            lambda batch, batch_id: handle_arrivals(warehouse, listing, read_pages, batch, load_ts, pages_per_load))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
