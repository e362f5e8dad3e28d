"""The landing area: the object listing and the lines of landed page files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PREFIX = "phase1/"
PAGE_SUFFIX = ".ndjson"


class NoLandedFiles(RuntimeError):
    """Raised when a listing holds no NDJSON page under the requested prefix."""


def normalize_prefix(prefix: str | None) -> str:
    prefix = prefix or DEFAULT_PREFIX
    return prefix if prefix.endswith("/") else prefix + "/"


def run_prefix(prefix: str | None, run_id: str | None) -> str:
    base = normalize_prefix(prefix)
    return f"{base}{run_id}/" if run_id else base


def page_files(listing: DataFrame, prefix: str | None = DEFAULT_PREFIX,
               run_id: str | None = None) -> DataFrame:
    """Listed page files (``object_key``, ``size_bytes``) under a prefix or one run.

    A page is a key ending in ``.ndjson`` (case-sensitive), so ``.NDJSON``,
    ``.ndjson.tmp``, folder markers and manifests are not pages; zero-byte
    pages are.  Sorted by key in binary order.
    """
    under = run_prefix(prefix, run_id)
    return (
        listing.filter(F.col("object_key").startswith(under) & F.col("object_key").endswith(PAGE_SUFFIX))
        .select("object_key", "size_bytes")
        .orderBy("object_key")
    )


def landing_files(listing: DataFrame, prefix: str | None = DEFAULT_PREFIX,
                  run_id: str | None = None) -> DataFrame:
    """``page_files``, failing when no page qualifies."""
    files = page_files(listing, prefix, run_id)
    if files.isEmpty():
        raise NoLandedFiles(f"no {PAGE_SUFFIX} files under {run_prefix(prefix, run_id)}")
    return files


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landed lines of the given files (``object_key`` column); a file with no
    lines contributes none."""
    keys = files.select(F.col("object_key").alias("source_key"))
    return lines.join(keys, "source_key", "left_semi")


def page_lines(lines: DataFrame) -> DataFrame:
    """Lines of every landed page file, judged by key suffix alone."""
    return lines.filter(F.col("source_key").endswith(PAGE_SUFFIX))


# The listing rules as SQL over ``landing_objects`` and ``ledger_entries``.
LANDING_FILES_SQL = """
SELECT object_key, size_bytes FROM landing_objects
WHERE starts_with(object_key, 'phase1/') AND ends_with(object_key, '.ndjson')
ORDER BY object_key
"""

PENDING_FILES_SQL = """
SELECT object_key FROM landing_objects
WHERE starts_with(object_key, 'phase1/') AND ends_with(object_key, '.ndjson')
  AND object_key NOT IN (SELECT source_key FROM ledger_entries)
ORDER BY object_key
"""
