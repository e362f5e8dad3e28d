"""Criteria, running studies, spellings, recovered lines and the weekly refresh against plain Python."""

import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

import pytest

from phasewise import jobs
from phasewise.functions.text import UNICODE_WHITESPACE
from phasewise.operators.eligibility import criteria
from phasewise.sources.recovery import whole_objects
from tests import model as M
from tests.conftest import data_dir

DIR = "sf0.01"


@pytest.fixture(scope="module")
def model():
    return M.Model(data_dir(DIR))


def rows(df):
    return Counter(map(tuple, df.collect()))


def criteria_of(text):
    section, found = None, []
    for line in re.split("\r\n|\r|\n", text or ""):
        line = line.strip(UNICODE_WHITESPACE)
        bullet = line[:1] in {"*", "-", "•"} and (len(line) == 1 or line[1].isspace())
        heading = re.search(r"(?:^|\W)(inclusion|exclusion)\s+criteria:?$", line, re.I)
        if heading and not bullet:
            section = heading[1].lower()
        elif line[bullet:].strip():
            found.append((section, line[1:].strip() if bullet else line))
    return [(n, *c) for n, c in enumerate(found, 1)]


def test_study_eligibility(spark, model):
    found = rows(jobs.study_eligibility(spark, data_dir(DIR)))
    assert found == Counter((i, *c) for i, s in model.studies.items() for c in criteria_of(s["eligibility_criteria"]))


def test_criteria_of_odd_texts(spark):
    """Texts made up for the test."""
    texts = ["first\r\n* \r\nKey INCLUSION criteria:\r- a  b\n • c\n-5 mg\n* exclusion criteria\nExclusion  Criteria\n*\n*d",
             "", None, "noninclusion criteria\nInclusion criteria apply\nx\nx"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "nct_id string, eligibility_criteria string")
    assert rows(criteria(df)) == Counter((str(i), *c) for i, t in enumerate(texts) for c in criteria_of(t))


def test_running_studies(spark, model):
    want = defaultdict(lambda: [0, 0, 0])
    for s in model.studies.values():
        if s["start_end"] is None or s["start_end"] < 0 or s["overall_status"] == "WITHDRAWN":
            continue
        start, end = s["start_date"], s["completion_date"]
        for at in range(start.year * 12 + start.month - 1, end.year * 12 + end.month):
            month = dt.date(at // 12, at % 12 + 1, 1)
            if 1990 <= month.year <= 2030:
                for country in {None, *model.countries(s["nct_id"])}:
                    row = want[country, month]
                    row[0] += 1
                    row[1] += month == start.replace(day=1)
                    row[2] += month == end.replace(day=1)
    assert rows(jobs.running_studies(spark, data_dir(DIR))) == Counter((*k, *v) for k, v in want.items())


@pytest.mark.parametrize("scale", [DIR, "odd"])
def test_spelling_variants(spark, scale):
    m = M.Model(data_dir(scale))
    ids = defaultdict(set)
    for s in m.studies.values():
        for field in ("nct_id", "overall_status", "lead_sponsor_name"):
            ids[field, s[field]].add(s["nct_id"])
    for field, table, column in (("condition_name", "study_conditions", 1), ("country", "study_locations", 5)):
        for r in m.tables[table]:
            ids[field, r[column]].add(r[0])
    groups = defaultdict(list)
    for field, value in ids:
        if value is not None:
            groups[field, " ".join(value.split()).lower()].append(value)
    want = Counter()
    for (field, _), values in groups.items():
        if len(values) > 1:
            preferred = min(values, key=lambda v: (-len(ids[field, v]), len(v), v.encode()))
            everyone = set().union(*(ids[field, v] for v in values))
            want.update((field, v, len(ids[field, v]), preferred, len(everyone)) for v in values)
    assert want and rows(jobs.spelling_variants(spark, data_dir(scale))) == want


def test_whole_objects():
    """Deliberately broken lines, made up for the test."""
    assert list(whole_objects('{"a": 1.50}  [{"b": [{}]}, 3 ,{ "c":"]"} ] {"d": NaN} {"e": 1}')) == [
        '{"a": 1.50}', '{"b": [{}]}', '{ "c":"]"}']
    for nothing in ("", "  ", "{'a': 1}", '{"a": ', '3 {"a": 1}', "[]", "[[{}]]", "[{} {}]"):
        assert list(whole_objects(nothing)) == []


@pytest.mark.parametrize("scale", [DIR, "odd"])
def test_recover_rejected_lines(spark, scale):
    m = M.Model(data_dir(scale))
    want = Counter()
    for r in m.classified:
        if r["status"] not in ("malformed_json", "missing_id"):
            continue
        number = 0
        for text in whole_objects(r["line"]):
            record = json.loads(text)
            nct_id = M.get(record, "protocolSection", "identificationModule", "nctId")
            if not isinstance(nct_id, str) or not nct_id:
                continue
            number += 1
            date = M.parse_date(M.get(record, "protocolSection", "statusModule", "lastUpdatePostDateStruct", "date"))
            stored = m.studies.get(nct_id)
            newer = stored and date and (stored["last_update_post_date"] is None or date > stored["last_update_post_date"])
            gain = "lost study" if stored is None else "newer version" if newer else "none"
            want[r["source_key"], r["line_no"], number, nct_id, date, gain] += 1
    assert want and rows(jobs.recover_rejected_lines(spark, data_dir(scale))) == want


def test_weekly_refresh(spark, model, tmp_path):
    d, root = data_dir(DIR), str(tmp_path / "warehouse")
    ledgered = {e["source_key"] for e in model.ledger}

    def winners(wanted):
        best, pages = {}, set(model.page_keys)
        for r in model.classified:
            if r["status"] == "valid" and r["source_key"] in pages and wanted(r["source_key"]):
                date = M.parse_date(M.get(r["obj"], "protocolSection", "statusModule", "lastUpdatePostDateStruct", "date"))
                rank = (r["source_key"], date or dt.date.min, hashlib.sha256(r["line"].encode()).hexdigest())
                best[r["nct_id"]] = max(best.get(r["nct_id"], (rank, r)), (rank, r), key=lambda x: x[0])
        return {i: r["obj"] for i, (_, r) in best.items()}

    before, pending = winners(lambda k: k in ledgered), winners(lambda k: k not in ledgered)
    want = {}
    for i, record in pending.items():
        if i not in before:
            want[i] = ("new", [], [])
            continue
        old, new = M.flatten(i, before[i]), M.flatten(i, record)
        old_rows, new_rows = M.children(i, before[i]), M.children(i, record)
        columns = sorted(c for c in new if old[c] != new[c])
        tables = sorted(t for t in new_rows if Counter(old_rows[t]) != Counter(new_rows[t]))
        want[i] = ("changed" if columns or tables else "same", columns, tables)
    found = {r[0]: tuple(r[1:]) for r in jobs.weekly_refresh(spark, d, load_ts="2025-01-06", warehouse=root).collect()}
    assert found == want and {v[0] for v in want.values()} >= {"new", "changed"}
    assert jobs.weekly_refresh(spark, d, load_ts="2025-01-13", warehouse=root).count() == 0
