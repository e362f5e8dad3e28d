"""Plan shapes: no row-at-a-time Python, filters at the scan, bounded top-k."""

from phasewise import jobs
from phasewise.operators import reports as R
from phasewise.operators.filters import DurationFilters
from phasewise.plans.model import FullLoad, Landing
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark):
    fl = FullLoad(Landing(spark, data_dir("sf0.001")))
    for df in [R.duration_summary(fl.studies, fl.locations, DurationFilters(year=2020, country="Germany")),
               R.status_breakdown(fl.studies), R.top_countries(fl.locations)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_page_filter_reaches_the_scan(spark):
    df = jobs.status_breakdown(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(source_key), StringStartsWith(source_key,phase1/)" in text \
        or "StringStartsWith(source_key,phase1/)" in text


def test_version_choice_limits_before_the_shuffle(spark):
    fl = FullLoad(Landing(spark, data_dir("sf0.001")))
    text = fl.studies._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_top_k_does_not_sort_everything(spark):
    fl = FullLoad(Landing(spark, data_dir("sf0.001")))
    text = R.recent_studies(fl.studies)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in text
