"""NDJSON lines to study records.

A landed line is *blank* when nothing but white space remains after stripping
Unicode white space from both ends.  Otherwise the stripped text is a
*record* only if it is exactly one strict JSON value: double-quoted strings,
no comments, no leading zeros, nothing but white space after the value.
Single-quoted pseudo-JSON, cut-off JSON and JSON followed by junk are
*malformed*.  A record carries a study id when
``protocolSection.identificationModule.nctId`` is reached through objects and
holds a JSON string; a record whose id is missing or empty is *missing_id*,
every other record is *valid*.

Spark's JSON reader stops after the first complete value, ignores what
follows and recovers from some errors, so the stripped text is parsed inside a
wrapper object that ends with a marker member.  The text is one strict value
exactly when the marker can be read and the wrapper has these two members and
no others; a text that closes the wrapper's value early would add members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.coerce import json_string_only
from phasewise.functions.dates import registry_date
from phasewise.functions.text import UNICODE_WHITESPACE_SQL, strip_text
from phasewise.schemas import DOCUMENT_DDL, IDENTITY_DDL

# Name of the wrapper's marker member; a text that is one complete JSON value
# leaves the marker readable.
_MARKER = "__phasewise_end_of_value__"

# Reader options that make Spark's JSON parser as strict as the JSON grammar.
_STRICT = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

BLANK = "blank"
MALFORMED = "malformed_json"
MISSING_ID = "missing_id"
VALID = "valid"


def parse_strict(text: Column, document_ddl: str = DOCUMENT_DDL) -> Column:
    """Parse stripped text as one strict JSON value.

    Returns a struct with ``doc`` (the fields of ``document_ddl``; NULL where
    the value has no such path or is not an object) and a boolean member that
    is true exactly when the text is one strict JSON value (see
    ``is_complete``).  The struct is NULL when the text is more than one value.
    """
    wrapped = F.concat(F.lit('{"doc":'), text, F.lit(f',"{_MARKER}":true}}'))
    members = F.array(F.lit("doc"), F.lit(_MARKER))
    return F.when(F.json_object_keys(wrapped) == members,
                  F.from_json(wrapped, f"doc STRUCT<{document_ddl}>, `{_MARKER}` BOOLEAN", _STRICT))


def is_complete(parsed: Column) -> Column:
    """True when the text given to ``parse_strict`` was one strict JSON value."""
    return F.coalesce(parsed.getField(_MARKER), F.lit(False))


def once_per_row(df: DataFrame, keep: list[str], derived: list[Column]) -> DataFrame:
    """Project ``derived`` through a one-row generator.

    A filter on a projected column is normally pushed below the projection
    with the column's expression substituted, which would run the JSON parse
    a second time.  A filter cannot move below a generator whose output it
    reads, so the parse happens once per line whatever is filtered later.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))


def classify_lines(lines: DataFrame, document_ddl: str = IDENTITY_DDL) -> DataFrame:
    """Classify every landed line and extract its study id.

    ``lines`` needs ``source_key``, ``line_no`` and ``line``; all its columns
    are kept.  Adds ``record`` (the stripped text; NULL for blank and
    malformed lines), ``status`` (blank, malformed_json, missing_id or valid),
    ``nct_id`` (exact text, NULL unless valid), ``last_update_post_date`` (for
    ranking versions of a study) and ``doc`` (the parsed document shaped by
    ``document_ddl``, NULL for blank and malformed lines).
    """
    stripped = lines.withColumn("_text", F.nullif(strip_text(F.col("line")), F.lit("")))
    parsed = stripped.withColumn(
        "_parsed", F.when(F.col("_text").isNotNull(), parse_strict(F.col("_text"), document_ddl))
    )
    doc = F.col("_parsed.doc")
    raw_id = json_string_only(doc.getField("protocolSection").getField("identificationModule")
                              .getField("nctId"))
    complete = is_complete(F.col("_parsed"))
    status = (
        F.when(F.col("_text").isNull(), F.lit(BLANK))
        .when(~complete, F.lit(MALFORMED))
        .when(raw_id.isNull() | (raw_id == ""), F.lit(MISSING_ID))
        .otherwise(F.lit(VALID))
    )
    is_valid = complete & raw_id.isNotNull() & (raw_id != "")
    lupd = registry_date(doc.getField("protocolSection").getField("statusModule")
                         .getField("lastUpdatePostDateStruct").getField("date"))
    return once_per_row(
        parsed,
        lines.columns,
        [
            F.when(complete, F.col("_text")).alias("record"),
            status.alias("status"),
            F.when(is_valid, raw_id).alias("nct_id"),
            F.when(is_valid, lupd).alias("last_update_post_date"),
            F.when(complete, doc).alias("doc"),
        ],
    )


def ndjson_scan(lines: DataFrame) -> DataFrame:
    """One row per record (blank and malformed lines skipped)."""
    return (
        classify_lines(lines)
        .filter(F.col("status").isin(VALID, MISSING_ID))
        .select("source_key", "line_no", "nct_id", "record")
    )


def rejected_records(lines: DataFrame) -> DataFrame:
    """Lines that cannot load: malformed JSON, or a record without a study id."""
    return (
        classify_lines(lines)
        .filter(F.col("status").isin(MALFORMED, MISSING_ID))
        .select("source_key", "line_no", F.col("status").alias("reason"), "line")
    )


def valid_records(lines: DataFrame) -> DataFrame:
    """Records carrying a non-empty study id; repeats are kept."""
    return (
        classify_lines(lines)
        .filter(F.col("status") == VALID)
        .select("source_key", "line_no", "nct_id")
    )


# -- the rules as SQL, over the table ``registry_lines`` -----------------------

_ID_PATH = "$.protocolSection.identificationModule.nctId"

# Common table expressions ``classified`` and ``ided``: every landed line with
# its class and study id.
CLASSIFIED_LINES_SQL = f"""
classified AS (
  SELECT source_key, run_id, line_no, line, s AS record,
         CASE WHEN s = '' THEN 'blank'
              WHEN NOT json_valid(s) THEN 'malformed_json'
              WHEN json_type(s, '{_ID_PATH}') = 'VARCHAR' AND json_extract_string(s, '{_ID_PATH}') <> ''
                THEN 'valid'
              ELSE 'missing_id' END AS status
  FROM (SELECT *, trim(line, {UNICODE_WHITESPACE_SQL}) AS s FROM registry_lines)
),
ided AS (
  SELECT *, CASE WHEN status = 'valid' THEN json_extract_string(record, '{_ID_PATH}') END AS nct_id
  FROM classified
)"""

NDJSON_SCAN_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT source_key, line_no, nct_id, record FROM ided WHERE status IN ('valid', 'missing_id')
"""

REJECTED_RECORDS_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT source_key, line_no, status AS reason, line FROM ided WHERE status IN ('malformed_json', 'missing_id')
"""

VALID_RECORDS_SQL = f"""
WITH {CLASSIFIED_LINES_SQL}
SELECT source_key, line_no, nct_id FROM ided WHERE status = 'valid'
"""
