"""Column functions: white space, dates, coercions, the strict JSON gate."""

import datetime as dt

from pyspark.sql import functions as F

from phasewise.functions import db_boolean, db_integer, registry_date, strip_to_null
from phasewise.sources.ndjson import classify_lines


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_accept_three_shapes(spark):
    got = _one_col(spark, ["2021-03-15", " 2021-03 ", "2021", "　" + "2020-02-29\n"], registry_date)
    assert got == [dt.date(2021, 3, 15), dt.date(2021, 3, 1), dt.date(2021, 1, 1), dt.date(2020, 2, 29)]


def test_dates_reject_everything_else(spark):
    bad = ["", "2021-02-30", "2021-13", "0000", "0000-01-01", "2021-3-5", "20210315",
           "2021-03-15T10:00", "abc", None]
    assert _one_col(spark, bad, registry_date) == [None] * len(bad)


def test_strip_uses_unicode_white_space(spark):
    vals = ["\n text\t", "   　 ", " a b ", "", None]
    assert _one_col(spark, vals, strip_to_null) == ["text", None, "a b", None, None]


def test_boolean_and_integer_text(spark):
    bools = ["true", " FALSE ", "t", "no", "On", "off", "1", "0", "yes", "maybe", "{}", None]
    assert _one_col(spark, bools, db_boolean) == [True, False, True, False, True, False, True, False,
                                                 True, None, None, None]
    ints = ["12", " -3 ", "+7", "12.0", "1e3", "99999999999", "x", None]
    assert _one_col(spark, ints, db_integer) == [12, -3, 7, None, None, None, None, None]


def test_line_classes(spark):
    # Invented lines for the test: blank, cut-off, junk after a value,
    # single quotes, an empty object, an array, empty and non-string ids.
    lines = [
        "   ",
        '{"protocolSection": {"identificationModule": {"nctId": "NCT1"}',
        '{"protocolSection": {"identificationModule": {"nctId": "NCT1"}}} junk',
        "{'protocolSection': {'identificationModule': {'nctId': 'NCT1'}}}",
        "{}",
        "[1, 2]",
        '{"protocolSection": {"identificationModule": {"nctId": ""}}}',
        '{"protocolSection": {"identificationModule": {"nctId": 12345}}}',
        '{"protocolSection": {"identificationModule": {"nctId": " "}}}',
        ' {"protocolSection": {"identificationModule": {"nctId": "NCT2"}}}  ',
        '{"protocolSection": {"identificationModule": {"nctId": "NCT3"}}}\t',
        '{"protocolSection": {"identificationModule": [{"nctId": "NCT4"}]}}',
    ]
    df = spark.createDataFrame([("k", i + 1, l) for i, l in enumerate(lines)], "source_key string, line_no int, line string")
    got = [(r.status, r.nct_id) for r in classify_lines(df).orderBy("line_no").collect()]
    assert got == [
        ("blank", None), ("malformed_json", None), ("malformed_json", None), ("malformed_json", None),
        ("missing_id", None), ("missing_id", None), ("missing_id", None), ("missing_id", None),
        ("valid", " "), ("valid", "NCT2"), ("valid", "NCT3"), ("missing_id", None),
    ]
