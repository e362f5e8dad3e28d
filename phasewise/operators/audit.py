"""Checks over landed data and the warehouse: integrity, duplicates, rollbacks,
run totals and reconciliation of the listing with notifications and ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.schemas import CHILD_KEYS, CHILD_TABLES_DDL
from phasewise.sources.landing import PAGE_SUFFIX
from phasewise.sources.ndjson import BLANK, CLASSIFIED_LINES_SQL, MALFORMED, MISSING_ID, VALID, classify_lines

ID_LENGTH_LIMIT = 20


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse's keys, not-null and foreign-key rules and
    of the id length, one row per check (zero counts included).

    Every table is read once.  The rows of ``studies`` and its child tables are
    counted together, per id, table and unique key, and then per id, where a
    missing parent shows.
    """
    keys = {"studies": ["nct_id"], **CHILD_KEYS}
    names = ["studies", *CHILD_TABLES_DDL]
    tagged = [tables[name].select("nct_id", F.lit(name).alias("of"),
                                  F.array(*[F.col(c).cast("string") for c in keys.get(name, [])]).alias("key"))
              for name in names]
    per_key = reduce(DataFrame.unionByName, tagged).groupBy("nct_id", "of", "key").agg(F.count(F.lit(1)).alias("n"))
    n, extra = F.col("n"), F.when(F.size("key") > 0, F.col("n") - 1).otherwise(0)

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("of") == name, amount)), F.lit(0))

    per_id = per_key.groupBy("nct_id").agg(
        *[total(n, name).alias(name) for name in names],
        *[total(extra, name).alias(f"{name}_extra") for name in keys])
    no_id, has_id = F.col("nct_id").isNull(), F.col("nct_id").isNotNull()
    checks = {
        "studies_null_id": F.when(no_id, F.col("studies")),
        "studies_duplicate_id": F.when(has_id, F.col("studies_extra")),
        "studies_id_too_long": F.when(F.length("nct_id") > ID_LENGTH_LIMIT, F.col("studies")),
    }
    for name in CHILD_TABLES_DDL:
        checks[f"{name}_null_id"] = F.when(no_id, F.col(name))
        checks[f"{name}_orphan"] = F.when(has_id & (F.col("studies") == 0), F.col(name))
        if name in CHILD_KEYS:
            checks[f"{name}_duplicate_key"] = F.col(f"{name}_extra")
    counted = per_id.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in checks.items()]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations"))
                           for name in checks])))
    ledger = tables["processed_files"].groupBy("source_key").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))
    return counted.unionByName(ledger.select(F.lit("processed_files_duplicate_key").alias("check_name"), "violations"))


def duplicate_ids_in_file(lines: DataFrame) -> DataFrame:
    """Ids with more than one valid record in one file, and how many distinct
    record texts those copies have."""
    valid = classify_lines(lines).filter(F.col("status") == VALID)
    # Versions are told apart by the SHA-256 of their text, so only digests
    # are shuffled for the distinct count, not whole documents.
    return (
        valid.groupBy("source_key", "nct_id")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_distinct(F.sha2("record", 256)).alias("distinct_versions"))
        .filter(F.col("records") > 1)
    )


def version_rollbacks(page_lines: DataFrame) -> DataFrame:
    """Studies whose current row is older than a version already landed.

    One aggregation per ``nct_id`` with partial aggregation before the
    shuffle, so a study repeated across very many lines is not one hot task:
    the winner is the greatest (key, update date with NULL lowest, line hash,
    line number), as a load picks it, and the newest version is the greatest
    (update date, key).
    """
    valid = classify_lines(page_lines).filter(F.col("status") == VALID)
    lupd = F.col("last_update_post_date")
    winner = F.struct(
        F.col("source_key").alias("source_key"),
        lupd.isNotNull().alias("dated"),
        lupd.alias("update_date"),
        F.sha2(F.col("line"), 256).alias("line_hash"),
        F.col("line_no").alias("line_no"),
    )
    newest = F.struct(lupd.alias("update_date"), F.col("source_key").alias("source_key"))
    per_study = valid.groupBy("nct_id").agg(F.max(winner).alias("w"), F.max(newest).alias("n"))
    joined = per_study.select(
        "nct_id",
        F.col("w.source_key").alias("winner_source_key"),
        F.col("w.update_date").alias("winner_update_date"),
        F.col("n.source_key").alias("newest_source_key"),
        F.col("n.update_date").alias("newest_update_date"),
    )
    return joined.filter(
        F.col("newest_update_date").isNotNull()
        & (F.col("winner_update_date").isNull() | (F.col("winner_update_date") < F.col("newest_update_date")))
    )


def landing_run_summary(lines: DataFrame) -> DataFrame:
    """Per run: files, lines, and lines by class (blank, malformed, id-less, valid)."""
    c = classify_lines(lines)
    s = F.col("status")
    return c.groupBy("run_id").agg(
        F.count_distinct("source_key").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == BLANK).alias("blank_lines"),
        F.count_if(s == MALFORMED).alias("malformed_lines"),
        F.count_if(s == MISSING_ID).alias("missing_id_lines"),
        F.count_if(s == VALID).alias("valid_records"),
        F.count_distinct("nct_id").alias("distinct_ids"),
    )


def _deliveries(events: DataFrame) -> DataFrame:
    return events.groupBy("object_key").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("event_id", "received_at").alias("deliveries"),
        F.min("event_time").alias("first_event_time"),
        F.min("received_at").alias("first_received_at"),
    )


def arrival_reconciliation(listing: DataFrame, events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every key listed (folder markers excluded) or notified: whether it is
    listed, its distinct events and deliveries, and whether it is ledgered."""
    listed = listing.filter(~F.col("object_key").endswith("/")).select("object_key").distinct() \
        .withColumn("in_listing", F.lit(True))
    notified = _deliveries(events).select("object_key", "events", "deliveries")
    ledgered = ledger.select(F.col("source_key").alias("object_key")).distinct() \
        .withColumn("ledgered", F.lit(True))
    return (
        listed.join(notified, "object_key", "full_outer")
        .join(ledgered, "object_key", "left")
        .select(
            "object_key",
            F.coalesce(F.col("in_listing"), F.lit(False)).alias("in_listing"),
            F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
            F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
            F.coalesce(F.col("ledgered"), F.lit(False)).alias("ledgered"),
        )
    )


def unprocessed_arrivals(listing: DataFrame, events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Notified page files that exist but are not in the ledger yet."""
    pages = events.filter(F.col("object_key").endswith(PAGE_SUFFIX))
    return (
        _deliveries(pages)
        .join(listing.select("object_key"), "object_key", "left_semi")
        .join(ledger.select(F.col("source_key").alias("object_key")), "object_key", "left_anti")
        .select("object_key", "first_event_time", "first_received_at",
                F.col("deliveries").cast("bigint"))
    )


def ledger_drift(ledger: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Every ledger entry checked against the landing area today.

    ``listed``: the key is still in the listing; ``current_studies``: distinct
    valid ids the file holds now; ``count_differs``: the recorded count (NULL
    when unknown) is not today's; ``reuploaded_after_load``: the object was
    written after the entry was recorded, so the warehouse may hold older
    content and an unforced load will not pick it up.
    """
    counts = (
        classify_lines(lines.join(ledger.select("source_key"), "source_key", "left_semi"))
        .groupBy("source_key")
        .agg(F.count_distinct(F.when(F.col("status") == VALID, F.col("nct_id"))).alias("current_studies"))
    )
    listed = listing.select(F.col("object_key").alias("source_key"), "last_modified")
    return (
        ledger.join(listed, "source_key", "left")
        .join(counts, "source_key", "left")
        .select(
            "source_key",
            F.col("studies_upserted").alias("recorded_studies"),
            F.col("last_modified").isNotNull().alias("listed"),
            F.when(F.col("last_modified").isNotNull(),
                   F.coalesce(F.col("current_studies"), F.lit(0))).cast("bigint").alias("current_studies"),
            "processed_at",
            "last_modified",
            (F.col("last_modified").isNotNull()
             & ~F.col("studies_upserted").eqNullSafe(F.coalesce(F.col("current_studies"), F.lit(0))))
            .alias("count_differs"),
            F.coalesce(F.col("last_modified") > F.col("processed_at"), F.lit(False)).alias("reuploaded_after_load"),
        )
    )


def notification_latency(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery delay of notifications per day received: deliveries, median,
    95th percentile and maximum delay in seconds (percentiles approximate,
    rank error at most 1/accuracy).  Identical logged copies count once."""
    deliveries = events.dropDuplicates(["event_id", "received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    return (
        deliveries.groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.percentile_approx(delay, 0.5, accuracy).alias("median_delay_s"),
            F.percentile_approx(delay, 0.95, accuracy).alias("p95_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
        .orderBy("day")
    )


# -- the rules as SQL over the input tables -------------------------------------

LANDING_RUN_SUMMARY_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT run_id, count(DISTINCT source_key) AS files, count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE status = 'malformed_json') AS malformed_lines,
       count(*) FILTER (WHERE status = 'missing_id') AS missing_id_lines,
       count(*) FILTER (WHERE status = 'valid') AS valid_records,
       count(DISTINCT nct_id) AS distinct_ids
FROM ided GROUP BY run_id ORDER BY run_id
"""

DUPLICATE_IDS_IN_FILE_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT source_key, nct_id, count(*) AS records, count(DISTINCT record) AS distinct_versions
FROM ided WHERE status = 'valid' GROUP BY source_key, nct_id HAVING count(*) > 1
"""

ARRIVAL_RECONCILIATION_SQL = """
WITH listed AS (SELECT DISTINCT object_key FROM landing_objects WHERE NOT ends_with(object_key, '/')),
notified AS (
  SELECT object_key, count(DISTINCT event_id) AS events, count(DISTINCT (event_id, received_at)) AS deliveries
  FROM arrival_events GROUP BY object_key
),
keys AS (SELECT object_key FROM listed UNION SELECT object_key FROM notified)
SELECT k.object_key,
       k.object_key IN (SELECT object_key FROM listed) AS in_listing,
       coalesce(n.events, 0) AS events, coalesce(n.deliveries, 0) AS deliveries,
       k.object_key IN (SELECT source_key FROM ledger_entries) AS ledgered
FROM keys k LEFT JOIN notified n USING (object_key)
"""

UNPROCESSED_ARRIVALS_SQL = """
SELECT object_key, min(event_time) AS first_event_time, min(received_at) AS first_received_at,
       count(DISTINCT (event_id, received_at)) AS deliveries
FROM arrival_events
WHERE ends_with(object_key, '.ndjson')
  AND object_key IN (SELECT object_key FROM landing_objects)
  AND object_key NOT IN (SELECT source_key FROM ledger_entries)
GROUP BY object_key
"""
