"""Reports over a loaded warehouse equal those built from the landing area."""

from phasewise import jobs
from tests.conftest import data_dir


def test_reports_over_a_loaded_warehouse(spark, tmp_path):
    d = data_dir("sf0.01")
    wh = str(tmp_path / "warehouse")
    first = jobs.force_reload_all(spark, d, warehouse=wh, load_ts="2025-01-06 06:00:00").first()
    again = jobs.load_all(spark, d, warehouse=wh, load_ts="2025-01-07 06:00:00").first()
    # Every page with a record is ledgered now; only pages without one load again, changing nothing.
    assert again.files_processed + again.files_skipped == first.files_processed
    assert again.files_skipped > 0 and again.studies_upserted == 0
    for name in ["status_breakdown", "sponsor_class", "top_conditions", "top_countries", "countries_completed",
                 "enrollment_distribution", "duration_by_sponsor", "duration_summary_by_country"]:
        job = getattr(jobs, name)
        stored = sorted(map(tuple, job(spark, d, warehouse=wh).collect()), key=str)
        built = sorted(map(tuple, job(spark, d).collect()), key=str)
        assert stored == built, name
    stored = jobs.duration_studies(spark, d, country="Germany", warehouse=wh).collect()
    built = jobs.duration_studies(spark, d, country="Germany").collect()
    assert [tuple(r) for r in stored] == [tuple(r) for r in built]
