"""Properties: batch loading equals file-by-file loading, and the line
classifier agrees with Python's strict JSON parser on generated lines."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from phasewise.plans.load import load_files
from phasewise.plans.model import as_timestamp
from phasewise.plans.warehouse import Warehouse
from phasewise.sources.ndjson import classify_lines
from tests import model as M
from tests.test_load import Landing, doc

K1 = "phase1/20240101T060000Z/page_00001.ndjson"
K2 = "phase1/20240101T060000Z/page_00002.ndjson"
K3 = "phase1/20240108T060000Z/page_00001.ndjson"
K4 = "phase1/20240115T060000Z/page_00001.ndjson"


def _tables(wh):
    out = {}
    for name in ["studies", "study_locations", "processed_files", "rejected_lines"]:
        cols = [c for c in wh.table(name).columns if c not in ("created_at", "updated_at", "processed_at")]
        out[name] = sorted(map(tuple, wh.table(name).select(*cols).collect()), key=str)
    return out


def test_one_batch_equals_file_by_file(spark, tmp_path):
    # Invented pages: repeats within a file, a stale version in a later file,
    # an id-less record and a malformed line.
    files = {
        K1: [doc("A", "a1", ["US"], updated="2024-01-01"), doc("A", "a2", ["CA"], updated="2024-02-01"),
             doc("B", "b1")],
        K2: [doc("C", "c1", ["DE", "FR"]), "{}", "{oops"],
        K3: [doc("A", "a0", [], updated="2020-01-01"), doc("C", "c2")],
        K4: [doc("D", "d1", ["US", "US"]), doc("B", "b2", ["JP"])],
    }
    landing = Landing(spark, files)
    ts = as_timestamp("2024-03-01 00:00:00")
    batch = Warehouse(spark, str(tmp_path / "batch"))
    all_keys = spark.createDataFrame([(k,) for k in files], "object_key string")
    load_files(batch, all_keys, landing.lines, force=False, load_ts=ts)
    single = Warehouse(spark, str(tmp_path / "single"))
    for key in sorted(files):
        one = spark.createDataFrame([(key,)], "object_key string")
        load_files(single, one, landing.lines, force=False, load_ts=ts)
    assert _tables(batch) == _tables(single)
    titles = {r.nct_id: r.brief_title for r in batch.table("studies").collect()}
    assert titles == {"A": "a0", "B": "b2", "C": "c2", "D": "d1"}


_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                     st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
_json = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)), max_leaves=8)
_ids = st.one_of(st.just(None), st.text(max_size=6), st.integers(0, 99))


@st.composite
def _line(draw):
    """A generated line: a study-like object, any JSON value, or a damaged one."""
    if draw(st.booleans()):
        value = {"protocolSection": {"identificationModule": {"nctId": draw(_ids)}}, "x": draw(_json)}
    else:
        value = draw(_json)
    text = json.dumps(value, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "cut", "junk", "pad", "quote"]))
    if damage == "cut" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "junk":
        text = text + draw(st.sampled_from([" x", "}", "]", ",1", " 1"]))
    elif damage == "pad":
        text = draw(st.sampled_from([" ", "\t", "　", "\n"])) + text + " "
    elif damage == "quote":
        text = text.replace('"', "'")
    return text


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line(), min_size=1, max_size=80))
def test_classifier_agrees_with_strict_python(spark, lines):
    df = spark.createDataFrame([("k", i + 1, l) for i, l in enumerate(lines)],
                               "source_key string, line_no int, line string")
    got = [(r.status, r.nct_id) for r in classify_lines(df).orderBy("line_no").collect()]
    want = [(s, nid) for s, _, _, nid in (M.classify(l) for l in lines)]
    assert got == want
