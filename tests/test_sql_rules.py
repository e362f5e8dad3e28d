"""Jobs agree with plain SQL statements of their rules, run in DuckDB."""

from collections import Counter

import duckdb
import pytest

from phasewise import jobs
from phasewise.operators import audit, filters, reports
from phasewise.sources import landing, ndjson
from tests.conftest import data_dir

# Each job with the SQL statement of its rules, kept beside the job's code.
BY_JOB = {
    "ndjson_scan": ndjson.NDJSON_SCAN_SQL,
    "rejected_records": ndjson.REJECTED_RECORDS_SQL,
    "valid_records": ndjson.VALID_RECORDS_SQL,
    "landing_files": landing.LANDING_FILES_SQL,
    "pending_files": landing.PENDING_FILES_SQL,
    "landing_run_summary": audit.LANDING_RUN_SUMMARY_SQL,
    "duplicate_ids_in_file": audit.DUPLICATE_IDS_IN_FILE_SQL,
    "arrival_reconciliation": audit.ARRIVAL_RECONCILIATION_SQL,
    "unprocessed_arrivals": audit.UNPROCESSED_ARRIVALS_SQL,
    "status_breakdown": reports.STATUS_BREAKDOWN_SQL,
    "sponsor_class": reports.SPONSOR_CLASS_SQL,
    "duration_summary": reports.DURATION_SUMMARY_SQL,
    "duration_by_sponsor": reports.DURATION_BY_SPONSOR_SQL,
    "filter_completed": filters.FILTER_COMPLETED_SQL,
}

TABLES = ["registry_lines", "landing_objects", "ledger_entries", "arrival_events"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(directory: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, scale, name):
    d = data_dir(scale)
    got = Counter(tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, d).collect())
    want = Counter(duck(d, BY_JOB[name]))
    assert got == want
