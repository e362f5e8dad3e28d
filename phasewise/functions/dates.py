"""Registry date strings to DATE."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phasewise.functions.text import strip_text

# A full date after padding a year-month or a year.
_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def registry_date(raw: Column) -> Column:
    """Parse a registry date string.

    After stripping, ``YYYY-MM-DD`` must be a real calendar date, ``YYYY-MM``
    gives the first of the month (month 01-12) and ``YYYY`` gives 1 January.
    Year 0000, other shapes (``2021-3-5``, ``20210315``, times, words) and
    impossible dates (``2021-02-30``) give NULL.  The shorter shapes are
    padded to a full date by length, so one shape test covers all three;
    ``try_cast`` keeps ANSI mode from failing the job on a bad value.
    """
    s = strip_text(raw)
    n = F.length(s)
    padded = (F.when(n == 10, s).when(n == 7, F.concat(s, F.lit("-01")))
              .when(n == 4, F.concat(s, F.lit("-01-01"))))
    return F.when(padded.rlike(_FULL) & ~padded.startswith("0000"), padded.try_cast("date"))


def registry_date_sql(raw: str) -> str:
    """The same rule as a SQL expression over the text expression ``raw``."""
    from phasewise.functions.text import UNICODE_WHITESPACE_SQL

    s = f"trim({raw}, {UNICODE_WHITESPACE_SQL})"
    padded = f"(CASE length({s}) WHEN 10 THEN {s} WHEN 7 THEN {s} || '-01' WHEN 4 THEN {s} || '-01-01' END)"
    return (f"(CASE WHEN regexp_full_match({padded}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND {padded} NOT LIKE '0000%' THEN try_strptime({padded}, '%Y-%m-%d')::DATE END)")
