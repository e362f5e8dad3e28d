"""Reports over seven hand-made studies with known answers."""

import json

import pytest

from phasewise.operators import reports as R
from phasewise.operators.filters import DurationFilters, duration_population
from phasewise.plans.model import FullLoad


def _doc(nid, status, start, completion, cls, healthy, enrollment, countries):
    """An invented study document; None leaves the field out."""
    status_module = {}
    if status is not None:
        status_module["overallStatus"] = status
    if start is not None:
        status_module["startDateStruct"] = {"date": start}
    if completion is not None:
        status_module["completionDateStruct"] = {"date": completion}
    ps = {"identificationModule": {"nctId": nid, "briefTitle": f"Study {nid}"}, "statusModule": status_module,
          "sponsorCollaboratorsModule": {"leadSponsor": {"name": f"Sponsor {nid}", **({"class": cls} if cls else {})}},
          "eligibilityModule": {} if healthy is None else {"healthyVolunteers": healthy},
          "designModule": {} if enrollment is None else {"enrollmentInfo": {"count": enrollment}}}
    if countries is not None:
        ps["contactsLocationsModule"] = {"locations": [{"facility": "x", "country": c} for c in countries]}
    return json.dumps({"protocolSection": ps})


STUDIES = [
    ("G1", "COMPLETED", "2020-01-01", "2020-01-01", "INDUSTRY", True, 9, ["US", "US"]),
    ("G2", "COMPLETED", "2020-01", "2020-06-29", "INDUSTRY", False, 10, ["US", "CA"]),
    ("G3", "COMPLETED", "2020", "2020-12-31", None, None, 1000, None),
    ("G4", "COMPLETED", "2016-01-01", "2021-01-02", "UNKNOWN", True, None, ["CA", None]),
    ("G5", "COMPLETED", "2021-05-01", "2021-04-30", "OTHER", False, 49, ["DE"]),
    ("G6", "RECRUITING", "1989-12-31", None, "OTHER", True, 50, ["FR"]),
    ("G7", None, "2021-02-30", None, "OTHER", None, 0, None),
]


class _Landing:
    def __init__(self, lines):
        self.lines = lines


class _Tables:
    """Studies and locations as separate tables, as a loaded warehouse holds them."""

    def __init__(self, full):
        self.studies = full.studies.drop("site_countries")
        self.locations = full.locations


@pytest.fixture(scope="module", params=["one pass", "tables"])
def full(spark, request):
    rows = [("phase1/r/page_00001.ndjson", "r", i + 1, _doc(*s)) for i, s in enumerate(STUDIES)]
    lines = spark.createDataFrame(rows, "source_key string, run_id string, line_no int, line string")
    fl = FullLoad(_Landing(lines), listed=False)
    return fl if request.param == "one pass" else _Tables(fl)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_static_reports(full):
    s = full.studies
    assert rows(R.summary_stats(s)) == [(7, 5, 1, 0, 0, 0, 0, 0, 3)]
    assert sorted(rows(R.status_breakdown(s)), key=str) == sorted([("COMPLETED", 5), ("RECRUITING", 1), (None, 1)], key=str)
    assert rows(R.studies_by_year(s)) == [(2016, 1), (2020, 3), (2021, 1)]
    assert rows(R.sponsor_class(s)) == [("OTHER", 3), ("INDUSTRY", 2), ("UNKNOWN", 1), ("UNKNOWN", 1)]
    assert rows(R.enrollment_distribution(s)) == [("< 10", 2), ("10-49", 2), ("50-99", 1), ("1000+", 1)]
    assert rows(R.top_countries(full.locations)) == [("CA", 2), ("US", 2), ("DE", 1), ("FR", 1)]
    assert rows(R.countries_completed(s, full.locations)) == [("CA",), ("DE",), ("US",)]


def test_duration_reports(full):
    s, loc = full.studies, full.locations
    assert rows(R.duration_summary(s, loc)) == [(4, 593, 272.5, 0, 1828)]
    assert rows(R.duration_summary(s, loc, DurationFilters(year=1999))) == [(0, None, None, None, None)]
    assert rows(R.duration_histogram(s, loc)) == [("< 6 mo", 1, 0), ("6-12 mo", 1, 180), ("1-2 yr", 1, 365),
                                                  ("5+ yr", 1, 1828)]
    assert rows(R.duration_by_year(s, loc)) == [(2020, 3, 182), (2021, 1, 1828)]
    assert rows(R.duration_by_sponsor(s, loc)) == [("UNKNOWN", 2, 1097), ("INDUSTRY", 2, 90)]
    longest = [(r.nct_id, r.num_countries) for r in R.duration_studies(s, loc).collect()]
    assert longest == [("G4", 1), ("G3", 0), ("G2", 2), ("G1", 1)]
    assert rows(R.duration_share_of_max(s, loc).orderBy("nct_id")) == [
        ("G1", 0, 0), ("G2", 180, 10), ("G3", 365, 20), ("G4", 1828, 100)]


@pytest.mark.parametrize("f, ids", [
    (DurationFilters(country="CA"), ["G2", "G4"]),
    (DurationFilters(multicountry=True, country="DE"), ["G2"]),
    (DurationFilters(healthy_volunteers=False), ["G2"]),
    (DurationFilters(healthy_volunteers=True), ["G1", "G4"]),
    (DurationFilters(year=2020, country="US"), ["G1", "G2"]),
])
def test_filters(full, f, ids):
    pop = duration_population(full.studies, full.locations, f)
    assert sorted(r.nct_id for r in pop.select("nct_id").collect()) == ids
