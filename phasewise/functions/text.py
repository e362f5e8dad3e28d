"""White-space handling that matches Unicode white space, not just ASCII."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 code points):
# the ASCII controls TAB, LF, VT, FF, CR, the separators U+001C..U+001F, SPACE,
# NEL U+0085, NO-BREAK SPACE U+00A0, OGHAM SPACE MARK U+1680, the spaces
# U+2000..U+200A, LINE SEPARATOR U+2028, PARAGRAPH SEPARATOR U+2029,
# NARROW NO-BREAK SPACE U+202F, MEDIUM MATHEMATICAL SPACE U+205F and
# IDEOGRAPHIC SPACE U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column) -> Column:
    """Remove Unicode white space from both ends; inner text is untouched."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def strip_to_null(col: Column) -> Column:
    """Strip both ends; text that is empty afterwards (or missing) becomes NULL."""
    return F.nullif(strip_text(col), F.lit(""))


# The same characters as a SQL string expression, for statements of the rules in SQL.
UNICODE_WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
