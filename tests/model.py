"""A brute-force model of the warehouse in plain Python, used as an oracle.

It reads the input tables row by row and applies the rules directly
(``json.loads``, ``str.strip``, explicit sorting), sharing no code with the
Spark implementation.  It is only meant for small table sets.
"""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import json
import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq

PAGE = ".ndjson"


def read_rows(directory: str, table: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def _strict_loads(text: str):
    """Strict JSON: no NaN/Infinity, nothing after the value."""
    def reject(_):
        raise ValueError("non-finite number")
    return json.loads(text, parse_constant=reject)


def classify(line: str):
    """(status, record_text, parsed, nct_id)."""
    s = line.strip()
    if not s:
        return "blank", None, None, None
    try:
        obj = _strict_loads(s)
    except ValueError:
        return "malformed_json", None, None, None
    nid = None
    if isinstance(obj, dict):
        ps = obj.get("protocolSection")
        if isinstance(ps, dict):
            im = ps.get("identificationModule")
            if isinstance(im, dict) and isinstance(im.get("nctId"), str):
                nid = im["nctId"]
    if not nid:
        return "missing_id", s, obj, None
    return "valid", s, obj, nid


def get(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


REGISTRY_DATE = re.compile(r"(?P<year>[0-9]{4})(-(?P<month>[0-9]{2})(-(?P<day>[0-9]{2}))?)?")


def parse_date(value):
    """A registry date: a year, with month and day where known, else the first; None for anything else."""
    found = REGISTRY_DATE.fullmatch(str(value).strip()) if type(value) in (str, int) else None
    known = {unit: int(digits or 1) for unit, digits in found.groupdict().items()} if found else {"year": 0, "month": 0, "day": 0}
    in_calendar = 1 <= known["month"] <= 12 and known["year"] > 0 and \
        1 <= known["day"] <= calendar.monthrange(known["year"], known["month"])[1]
    return dt.date(**known) if in_calendar else None


def text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value)


def stripped(value):
    t = text(value)
    if t is None:
        return None
    t = t.strip()
    return t or None


_TRUE = {"t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"}
_FALSE = {"f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"}


def boolean(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return value
    t = str(value).strip().lower() if not isinstance(value, (int, float)) else str(value)
    if t in _TRUE:
        return True
    if t in _FALSE:
        return False
    return None


def integer(value):
    if value is None or isinstance(value, (dict, list, bool)):
        return None
    if isinstance(value, int):
        return value if -2**31 <= value < 2**31 else None
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
        v = int(value)
        return v if -2**31 <= v < 2**31 else None
    return None


STUDY_PATHS = [
    ("brief_title", ("identificationModule", "briefTitle"), text),
    ("official_title", ("identificationModule", "officialTitle"), text),
    ("acronym", ("identificationModule", "acronym"), text),
    ("org_study_id", ("identificationModule", "orgStudyIdInfo", "id"), text),
    ("organization_name", ("identificationModule", "organization", "fullName"), text),
    ("organization_class", ("identificationModule", "organization", "class"), text),
    ("overall_status", ("statusModule", "overallStatus"), text),
    ("why_stopped", ("statusModule", "whyStopped"), text),
    ("status_verified_date", ("statusModule", "statusVerifiedDate"), text),
    ("has_expanded_access", ("statusModule", "expandedAccessInfo", "hasExpandedAccess"), boolean),
    ("start_date", ("statusModule", "startDateStruct", "date"), parse_date),
    ("start_date_type", ("statusModule", "startDateStruct", "type"), text),
    ("primary_completion_date", ("statusModule", "primaryCompletionDateStruct", "date"), parse_date),
    ("primary_completion_date_type", ("statusModule", "primaryCompletionDateStruct", "type"), text),
    ("completion_date", ("statusModule", "completionDateStruct", "date"), parse_date),
    ("completion_date_type", ("statusModule", "completionDateStruct", "type"), text),
    ("study_first_submit_date", ("statusModule", "studyFirstSubmitDate"), parse_date),
    ("study_first_post_date", ("statusModule", "studyFirstPostDateStruct", "date"), parse_date),
    ("last_update_submit_date", ("statusModule", "lastUpdateSubmitDate"), parse_date),
    ("last_update_post_date", ("statusModule", "lastUpdatePostDateStruct", "date"), parse_date),
    ("study_type", ("designModule", "studyType"), text),
    ("allocation", ("designModule", "designInfo", "allocation"), text),
    ("intervention_model", ("designModule", "designInfo", "interventionModel"), text),
    ("primary_purpose", ("designModule", "designInfo", "primaryPurpose"), text),
    ("masking", ("designModule", "designInfo", "maskingInfo", "masking"), text),
    ("enrollment_count", ("designModule", "enrollmentInfo", "count"), integer),
    ("enrollment_type", ("designModule", "enrollmentInfo", "type"), text),
    ("brief_summary", ("descriptionModule", "briefSummary"), stripped),
    ("detailed_description", ("descriptionModule", "detailedDescription"), stripped),
    ("eligibility_criteria", ("eligibilityModule", "eligibilityCriteria"), stripped),
    ("healthy_volunteers", ("eligibilityModule", "healthyVolunteers"), boolean),
    ("sex", ("eligibilityModule", "sex"), text),
    ("minimum_age", ("eligibilityModule", "minimumAge"), text),
    ("maximum_age", ("eligibilityModule", "maximumAge"), text),
    ("lead_sponsor_name", ("sponsorCollaboratorsModule", "leadSponsor", "name"), text),
    ("lead_sponsor_class", ("sponsorCollaboratorsModule", "leadSponsor", "class"), text),
    ("responsible_party_type", ("sponsorCollaboratorsModule", "responsibleParty", "type"), text),
    ("has_dmc", ("oversightModule", "oversightHasDmc"), boolean),
    ("is_fda_regulated_drug", ("oversightModule", "isFdaRegulatedDrug"), boolean),
    ("is_fda_regulated_device", ("oversightModule", "isFdaRegulatedDevice"), boolean),
    ("is_us_export", ("oversightModule", "isUsExport"), boolean),
    ("ipd_sharing", ("ipdSharingStatementModule", "ipdSharing"), text),
]


def flatten(nid: str, obj: dict) -> dict:
    row = {"nct_id": nid}
    for name, path, conv in STUDY_PATHS:
        row[name] = conv(get(obj, "protocolSection", *path))
    if "hasResults" not in obj:
        row["has_results"] = False
    else:
        row["has_results"] = boolean(obj["hasResults"])
    s, c = row["start_date"], row["completion_date"]
    row["start_end"] = (c - s).days if s and c else None
    return row


def _list(v):
    return v if isinstance(v, list) else []


def _field(item, key):
    return text(item.get(key)) if isinstance(item, dict) else None


def children(nid: str, obj: dict) -> dict[str, list[tuple]]:
    out = {}
    seen, phases = set(), []
    for p in _list(get(obj, "protocolSection", "designModule", "phases")):
        if isinstance(p, str) and p and p not in seen:
            seen.add(p)
            phases.append((nid, p))
    out["study_phases"] = phases
    seen, conds = set(), []
    for c in _list(get(obj, "protocolSection", "conditionsModule", "conditions")):
        if isinstance(c, str) and c and c not in seen:
            seen.add(c)
            conds.append((nid, c))
    out["study_conditions"] = conds
    out["study_interventions"] = [
        (nid, _field(i, "type"), _field(i, "name"), _field(i, "description"))
        for i in _list(get(obj, "protocolSection", "armsInterventionsModule", "interventions"))]
    outcomes = []
    for tag, key in (("primary", "primaryOutcomes"), ("secondary", "secondaryOutcomes"), ("other", "otherOutcomes")):
        for o in _list(get(obj, "protocolSection", "outcomesModule", key)):
            outcomes.append((nid, tag, _field(o, "measure"), _field(o, "description"), _field(o, "timeFrame")))
    out["study_outcomes"] = outcomes
    locs = []
    for s in _list(get(obj, "protocolSection", "contactsLocationsModule", "locations")):
        geo = s.get("geoPoint") if isinstance(s, dict) else None
        locs.append((nid, *[_field(s, k) for k in ("facility", "status", "city", "state", "country", "zip")],
                     coordinate(get(geo, "lat")), coordinate(get(geo, "lon"))))
    out["study_locations"] = locs
    sponsors, seen = [], set()
    module = get(obj, "protocolSection", "sponsorCollaboratorsModule")
    lead = get(module, "leadSponsor")
    entries = [("lead", text(get(lead, "name")), text(get(lead, "class")))]
    entries += [("collaborator", _field(c, "name"), _field(c, "class")) for c in _list(get(module, "collaborators"))]
    for kind, name, cls in entries:
        if name and (kind, name) not in seen:
            seen.add((kind, name))
            sponsors.append((nid, kind, name, cls))
    out["study_sponsors"] = sponsors
    for table, module_name in (("condition_mesh_terms", "conditionBrowseModule"),
                               ("intervention_mesh_terms", "interventionBrowseModule")):
        m = get(obj, "derivedSection", module_name)
        rows = [(nid, _field(x, "id"), _field(x, "term"), False) for x in _list(get(m, "meshes"))]
        rows += [(nid, _field(x, "id"), _field(x, "term"), True) for x in _list(get(m, "ancestors"))]
        out[table] = rows
    return out


def coordinate(value):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    if value is None or isinstance(value, (dict, list, bool)):
        return None
    try:
        d = Decimal(str(value).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < 1000 else None


class Model:
    """The full-load warehouse and reports of one table folder."""

    def __init__(self, directory: str, listed: bool = True):
        self.lines = read_rows(directory, "registry_lines")
        self.listing = read_rows(directory, "landing_objects")
        self.ledger = read_rows(directory, "ledger_entries")
        keys = {r["object_key"] for r in self.listing
                if r["object_key"].startswith("phase1/") and r["object_key"].endswith(PAGE)}
        self.page_keys = sorted(keys)
        self.classified = []
        for r in self.lines:
            status, rec, obj, nid = classify(r["line"])
            self.classified.append({**r, "status": status, "record": rec, "obj": obj, "nct_id": nid})
        best = {}
        for r in self.classified:
            if r["status"] != "valid" or not r["source_key"].endswith(PAGE):
                continue
            if listed and r["source_key"] not in keys:
                continue
            lupd = parse_date(get(r["obj"], "protocolSection", "statusModule", "lastUpdatePostDateStruct", "date"))
            rank = (r["source_key"], lupd is not None, lupd or dt.date.min,
                    hashlib.sha256(r["line"].encode("utf-8")).hexdigest(), r["line_no"])
            if r["nct_id"] not in best or rank > best[r["nct_id"]][0]:
                best[r["nct_id"]] = (rank, r)
        self.winners = {nid: r for nid, (_, r) in best.items()}
        self.studies = {nid: flatten(nid, r["obj"]) for nid, r in self.winners.items()}
        self.tables = defaultdict(list)
        for nid, r in self.winners.items():
            for name, rows in children(nid, r["obj"]).items():
                self.tables[name].extend(rows)

    # -- population and reports -------------------------------------------

    def completed(self):
        return [s for s in self.studies.values()
                if s["overall_status"] == "COMPLETED" and s["start_end"] is not None and s["start_end"] >= 0]

    def countries(self, nid):
        return {row[5] for row in self.tables["study_locations"] if row[0] == nid and row[5] is not None}

    def population(self, year=None, hv=None, multi=False, country=None):
        countries = defaultdict(set)
        for row in self.tables["study_locations"]:
            if row[5] is not None:
                countries[row[0]].add(row[5])
        out = []
        for s in self.completed():
            if year and (s["completion_date"] is None or s["completion_date"].year != year):
                continue
            if hv is not None and s["healthy_volunteers"] != hv:
                continue
            if multi:
                if len(countries[s["nct_id"]]) <= 1:
                    continue
            elif country and country not in countries[s["nct_id"]]:
                continue
            out.append(s)
        return out


def round_half_away(x) -> int:
    from fractions import Fraction
    return int(math.floor(abs(Fraction(x)) + Fraction(1, 2))) * (1 if x >= 0 else -1)


def duration_summary(pop) -> tuple:
    d = sorted(s["start_end"] for s in pop)
    if not d:
        return (0, None, None, None, None)
    from fractions import Fraction
    mean = Fraction(sum(d), len(d))
    return (len(d), round_half_away(mean), float(statistics.median(d)), d[0], d[-1])


def status_counts(studies) -> Counter:
    return Counter(s["overall_status"] for s in studies)
