"""Eligibility texts cut into single inclusion and exclusion criteria."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.text import UNICODE_WHITESPACE, strip_text

_SPACE = f"[{UNICODE_WHITESPACE}]"
_BULLET = rf"^[*\-•]({_SPACE}+|$)"
_HEADING = r"(?i)(^|[^\p{L}\p{N}])(inclusion|exclusion)" + _SPACE + r"+criteria:?$"


def criteria(studies: DataFrame) -> DataFrame:
    """One row per criterion: ``nct_id``, ``position`` (from 1), ``section`` and ``criterion``.

    Every non-empty line is a criterion, without its bullet, unless it is a heading: a line without bullet
    that ends in "inclusion criteria" or "exclusion criteria".  A heading opens its section,
    which is NULL before the first one.  All of it is work on one row, without a shuffle.
    """
    def line(text: Column, at: Column) -> Column:
        bare = strip_text(text)
        section = F.lower(F.regexp_extract(bare, _HEADING, 2))
        return F.struct(at.alias("at"), F.regexp_replace(bare, _BULLET, "").alias("criterion"),
                        F.when(~bare.rlike(_BULLET) & (section != ""), section).alias("opens"))

    lines = studies.select("nct_id", F.transform(F.split("eligibility_criteria", "\r\n|\r|\n"), line).alias("lines"))
    parts = lines.select(
        "nct_id", F.filter("lines", lambda x: x["opens"].isNull() & (x["criterion"] != "")).alias("criteria"),
        F.filter("lines", lambda x: x["opens"].isNotNull()).alias("headings"))
    listed = parts.select("nct_id", "headings", F.posexplode("criteria").alias("n", "c"))
    last = F.element_at(F.filter("headings", lambda h: h["at"] < F.col("c.at")), -1)
    return listed.select(
        "nct_id", (F.col("n") + 1).alias("position"),
        F.when(F.exists("headings", lambda h: h["at"] < F.col("c.at")), last["opens"]).alias("section"), "c.criterion")
