"""Decoding logged dashboard requests.

Each request names one query and, for the duration queries, a filter set.
The endpoint's rules: OPTIONS answers 200; GET (and any other method) takes
the name from the ``query`` parameter; POST parses the body (a missing body
is ``{}``) and takes ``query`` and ``filters`` from it, ignoring filters that
are not an object.  A body that is not JSON is a 400, as is an empty or
missing name.  Any other name answers 200, unknown names included.  Filter
values follow the truthiness of the JSON values: a truthy ``year`` must read
as an integer (else 500), ``healthy_volunteers`` is a boolean when present,
``multicountry`` is true when truthy and then ``country`` is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.sources.ndjson import is_complete, once_per_row, parse_strict

STATIC_QUERIES = [
    "summary_stats", "status_breakdown", "studies_by_year", "sponsor_class", "top_conditions",
    "top_countries", "fda_regulated", "intervention_types", "recent_studies",
    "enrollment_distribution", "countries_completed",
]
DURATION_QUERIES = [
    "duration_summary", "duration_histogram", "duration_by_year", "duration_by_sponsor",
    "duration_studies",
]

# Integer text as Python's int() reads it: optional white space and sign, digits.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def truthy(v: Column, kind: Column) -> Column:
    """JSON truthiness of ``v`` (whose ``schema_of_variant`` is ``kind``):
    null, false, 0, "" and empty containers are false."""
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(_is_number(kind), F.try_variant_get(v, "$", "double") != 0)
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .otherwise(~F.to_json(v).isin("{}", "[]"))
    )


def _as_text(v: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def _year(v: Column, kind: Column) -> Column:
    """A truthy year filter as int() reads it (NULL when it would fail)."""
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("int"))
        .when(_is_number(kind), F.try_variant_get(v, "$", "double").try_cast("int"))
        .when((kind == "STRING") & text.rlike(_INT_TEXT), F.trim(text).try_cast("int"))
    )


_MEMBERS = ["year", "healthy_volunteers", "multicountry", "country"]


def answer_requests(requests: DataFrame) -> DataFrame:
    """One row per request: method, query asked for, response status, whether
    the name is unknown, and the effective duration filters.

    The decoding is staged: each step names its results (the body, each
    filter member, each member's JSON type) so that later steps read columns
    instead of repeating expressions.
    """
    method = F.upper(F.col("http_method"))
    body_text = F.coalesce(F.col("body"), F.lit("{}"))
    staged = requests.withColumn("method", method).withColumn(
        "_parsed", F.when(F.col("method") == "POST",
                          parse_strict(body_text, "query VARIANT, filters VARIANT")))
    decoded = once_per_row(
        staged, ["request_id", "method", "query_param"],
        [is_complete(F.col("_parsed")).alias("json_ok"), F.col("_parsed.doc").alias("body")],
    )
    # Only an object fills the struct; arrays, strings, numbers and null leave it NULL.
    parts = decoded.select(
        "request_id", "method", "query_param", "json_ok",
        F.col("body").isNotNull().alias("body_is_object"),
        F.col("body.query").alias("q"),
        F.schema_of_variant(F.col("body.query")).alias("q_kind"),
        F.col("body.filters").alias("filters"),
        F.coalesce(F.schema_of_variant(F.col("body.filters")).startswith("OBJECT"), F.lit(False)).alias("filters_ok"),
    )
    members = parts.select(
        "*", *[F.when(F.col("filters_ok"), F.try_variant_get(F.col("filters"), f"$.{m}", "variant")).alias(m)
               for m in _MEMBERS])
    kinds = members.select("*", *[F.schema_of_variant(F.col(m)).alias(f"{m}_kind") for m in _MEMBERS])
    named = kinds.select(
        "*",
        F.when(F.col("method") == "OPTIONS", F.lit(None).cast("string"))
        .when(F.col("method") == "POST",
              F.when(F.col("body_is_object") & truthy(F.col("q"), F.col("q_kind")),
                     _as_text(F.col("q"), F.col("q_kind"))))
        .otherwise(F.nullif(F.col("query_param"), F.lit(""))).alias("query_name"),
        F.coalesce(truthy(F.col("year"), F.col("year_kind")), F.lit(False)).alias("year_set"),
        _year(F.col("year"), F.col("year_kind")).alias("year_value"),
        (F.col("healthy_volunteers").isNotNull() & (F.col("healthy_volunteers_kind") != "VOID")).alias("hv_set"),
        truthy(F.col("healthy_volunteers"), F.col("healthy_volunteers_kind")).alias("hv_value"),
        F.coalesce(truthy(F.col("multicountry"), F.col("multicountry_kind")), F.lit(False)).alias("multi"),
        F.coalesce(truthy(F.col("country"), F.col("country_kind")), F.lit(False)).alias("country_set"),
        _as_text(F.col("country"), F.col("country_kind")).alias("country_text"),
    )
    post = F.col("method") == "POST"
    is_duration = F.col("query_name").isin(DURATION_QUERIES)
    status = (
        F.when(F.col("method") == "OPTIONS", F.lit(200))
        .when(post & ~F.col("json_ok"), F.lit(400))
        .when(post & ~F.col("body_is_object"), F.lit(500))
        .when(F.col("query_name").isNull(), F.lit(400))
        .when(post & F.coalesce(F.substring(F.col("q_kind"), 1, 5).isin("OBJEC", "ARRAY"), F.lit(False)),
              F.lit(500))
        .when(is_duration & F.col("year_set") & F.col("year_value").isNull(), F.lit(500))
        .otherwise(F.lit(200))
    )
    answered = named.select("*", status.cast("int").alias("status_code"))
    filters_apply = (F.col("status_code") == 200) & is_duration
    # The generator keeps filters on these columns (which query, which status)
    # above the decoding instead of inlining the whole decoding into them.
    return once_per_row(answered, ["request_id", "method"], [
        F.col("query_name"),
        F.col("status_code"),
        F.when(F.col("query_name").isNotNull(),
               ~F.col("query_name").isin(STATIC_QUERIES + DURATION_QUERIES)).alias("unknown_query"),
        F.when(filters_apply & F.col("year_set"), F.col("year_value")).cast("int").alias("year"),
        F.when(filters_apply & F.col("hv_set"), F.col("hv_value")).alias("healthy_volunteers"),
        F.when(filters_apply, F.col("multi")).alias("multicountry"),
        F.when(filters_apply & ~F.col("multi") & F.col("country_set"), F.col("country_text")).alias("country"),
    ])
