"""Column expressions shared by the operators (all JVM-side built-ins)."""

from phasewise.functions.coerce import db_boolean, db_integer, json_scalar_text, json_string_only
from phasewise.functions.dates import registry_date
from phasewise.functions.text import UNICODE_WHITESPACE, strip_text, strip_to_null

__all__ = [
    "UNICODE_WHITESPACE",
    "db_boolean",
    "db_integer",
    "json_scalar_text",
    "json_string_only",
    "registry_date",
    "strip_text",
    "strip_to_null",
]
