"""Choosing the current version of every study.

The last file loaded wins: among the valid records of one id, the record from
the file loaded last is current; within one file the record with the latest
``last_update_post_date`` (NULL lowest) wins, then the greatest SHA-256 of the
raw line, so the choice is deterministic.  Loading files in ascending key
order makes "loaded last" the greatest key.

The choice is a ``row_number() == 1`` window partitioned by ``nct_id``;
Catalyst inserts a partial per-partition group limit before the shuffle, so
repeated versions of one id are cut down map-side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.dates import registry_date_sql
from phasewise.functions.text import strip_text
from phasewise.operators.flatten import study_columns, study_duration
from phasewise.sources.ndjson import (
    CLASSIFIED_LINES_SQL,
    DOCUMENT_DDL,
    VALID,
    classify_lines,
    once_per_row,
    parse_strict,
)


def pick_winners(valid: DataFrame, loaded_last: Column | None = None) -> DataFrame:
    """One row per ``nct_id``: its winning record.

    ``valid`` holds classified valid lines (``nct_id``, ``source_key``,
    ``line_no``, ``line`` or its SHA-256 as ``line_hash``, ``last_update_post_date``).  ``loaded_last`` orders
    files by load position, greatest last (default: ``source_key``).
    """
    position = loaded_last if loaded_last is not None else F.col("source_key")
    line_hash = F.col("line_hash") if "line_hash" in valid.columns else F.sha2(F.col("line"), 256)
    ranking = Window.partitionBy("nct_id").orderBy(
        position.desc(),
        F.col("last_update_post_date").desc_nulls_last(),
        line_hash.desc(),
        F.col("line_no").desc(),
    )
    return valid.withColumn("_rank", F.row_number().over(ranking)).filter("_rank = 1").drop("_rank")


def with_documents(winners: DataFrame) -> DataFrame:
    """Parse each winner's line into the full document (column ``doc``)."""
    parsed = winners.withColumn("_parsed", parse_strict(strip_text(F.col("line")), DOCUMENT_DDL))
    return once_per_row(parsed, winners.columns, [F.col("_parsed.doc").alias("doc")])


def all_versions(lines: DataFrame) -> DataFrame:
    """Every valid record with its parsed document in ``doc`` and what versions are ranked by."""
    valid = classify_lines(lines, DOCUMENT_DDL).filter(F.col("status") == VALID)
    return valid.select("nct_id", "source_key", "line_no", "line", "last_update_post_date", "doc",
                        F.sha2(F.col("line"), 256).alias("line_hash"))


def current_documents(lines: DataFrame) -> DataFrame:
    """The winning record per id with its text in ``line`` and the parsed document in ``doc``.

    Lines are parsed before the versions are compared, so that only the fields
    a report reads, and the text only where it is asked for, are shuffled.
    """
    return pick_winners(all_versions(lines)).drop("line_hash")


def site_countries(doc: Column) -> Column:
    """Distinct non-NULL site countries of one document (exact values)."""
    sites = doc.getField("protocolSection").getField("contactsLocationsModule").getField("locations")
    countries = F.transform(F.coalesce(sites, F.array()), lambda s: s.getField("country"))
    return F.array_distinct(F.filter(countries, lambda c: c.isNotNull()))


def study_rows(documents: DataFrame, load_ts: Column, with_sites: bool = False) -> DataFrame:
    """Studies table rows from current documents, as a first load writes them.

    ``with_sites`` adds ``site_countries`` (see ``site_countries``) so that
    geography filters and country reports can run on the same rows without
    a join to the locations.
    """
    extra = [site_countries(F.col("doc")).alias("site_countries")] if with_sites else []
    return documents.select(
        "nct_id",
        *study_columns(F.col("doc")),
        *extra,
    ).select(
        "*",
        study_duration(F.col("start_date"), F.col("completion_date")).alias("start_end"),
        load_ts.cast("timestamp").alias("created_at"),
        load_ts.cast("timestamp").alias("updated_at"),
    )


def _doc_text(path: str) -> str:
    return f"json_extract_string(record, '{path}')"


# Common table expressions ending in ``studies``: the current version of every
# study among the listed page files, with the columns the SQL statements of
# the reports read.
CURRENT_STUDIES_SQL = CLASSIFIED_LINES_SQL + f""",
pages AS (
  SELECT object_key FROM landing_objects
  WHERE starts_with(object_key, 'phase1/') AND ends_with(object_key, '.ndjson')
),
ranked AS (
  SELECT i.*, {registry_date_sql(_doc_text('$.protocolSection.statusModule.lastUpdatePostDateStruct.date'))} AS lupd,
         row_number() OVER (PARTITION BY nct_id ORDER BY source_key DESC, lupd DESC NULLS LAST,
                            sha256(line) DESC, line_no DESC) AS rn
  FROM ided i WHERE status = 'valid' AND source_key IN (SELECT object_key FROM pages)
),
studies AS (
  SELECT nct_id,
         {_doc_text('$.protocolSection.statusModule.overallStatus')} AS overall_status,
         {_doc_text('$.protocolSection.sponsorCollaboratorsModule.leadSponsor.class')} AS lead_sponsor_class,
         {registry_date_sql(_doc_text('$.protocolSection.statusModule.startDateStruct.date'))} AS start_date,
         {registry_date_sql(_doc_text('$.protocolSection.statusModule.completionDateStruct.date'))}
           AS completion_date,
         (completion_date - start_date) AS start_end
  FROM ranked WHERE rn = 1
)"""
