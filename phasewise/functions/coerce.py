"""Conversions of loosely typed JSON scalars, as the warehouse database does them.

The registry sometimes sends numbers and booleans as strings.  Documents are
parsed with such leaves declared as STRING (Spark then keeps the literal text
of numbers and booleans, and the JSON text of objects and arrays), and these
expressions turn the text into the column type the way a relational database
reads a text literal: trimmed, case-insensitive, NULL when it does not fit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean literals and their accepted unique prefixes, as the database's
# boolean input accepts them.
_TRUE_WORDS = ["t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"]
_FALSE_WORDS = ["f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"]

# Signed decimal integer text.
_INTEGER = r"^[+-]?[0-9]+$"


def db_boolean(text: Column) -> Column:
    """Text to BOOLEAN; anything that is not a boolean literal is NULL."""
    t = F.lower(F.trim(text))
    return F.when(t.isin(_TRUE_WORDS), F.lit(True)).when(t.isin(_FALSE_WORDS), F.lit(False))


def db_integer(text: Column) -> Column:
    """Text to INT; non-integers and values out of the INT range are NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def json_string_only(v: Column) -> Column:
    """A VARIANT leaf to STRING only when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def json_scalar_text(v: Column) -> Column:
    """A VARIANT leaf to its text: strings as they are, numbers and booleans
    as their literal, objects and arrays (not scalars) as NULL."""
    container = F.substring(F.schema_of_variant(v), 1, 5).isin("OBJEC", "ARRAY")
    return F.when(~container, F.try_variant_get(v, "$", "string"))
