"""Study records that are still whole inside rejected lines."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.text import UNICODE_WHITESPACE
from phasewise.sources.ndjson import VALID, classify_lines


def _refuse(name: str):
    raise ValueError(name)


def whole_objects(line: str) -> Iterator[str]:
    """The texts of the JSON objects that a line starts with, and of those directly in the arrays among them.

    Complete strict values are taken one after another, up to the first text that is none.
    """
    # Numbers stay text, so that any length is accepted.
    decoder = json.JSONDecoder(parse_constant=_refuse, parse_int=str, parse_float=str)

    def after_space(at: int) -> int:
        while at < len(line) and line[at] in UNICODE_WHITESPACE:
            at += 1
        return at

    at = after_space(0)
    while line[at:at + 1] in ("{", "["):
        try:
            _, end = decoder.raw_decode(line, at)
        except (ValueError, RecursionError):
            return
        if line[at] == "{":
            yield line[at:end]
        else:
            inner = after_space(at + 1)
            while inner < end and line[inner] != "]":
                _, stop = decoder.raw_decode(line, inner)
                if line[inner] == "{":
                    yield line[inner:stop]
                inner = after_space(stop)
                if line[inner] == ",":
                    inner = after_space(inner + 1)
        at = after_space(end)


def recovered_records(rejected: DataFrame) -> DataFrame:
    """Every whole record with a study id in ``rejected`` lines (``source_key``, ``line_no``, ``line``).

    ``record_no`` counts the records of a line from 1; ``record`` is the text of the record.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, no, n, text) for key, no, line in zip(batch["source_key"], batch["line_no"], batch["line"])
                     for n, text in enumerate(whole_objects(line))]
            yield pd.DataFrame(found, columns=["source_key", "line_no", "place", "line"])

    texts = rejected.select("source_key", "line_no", "line").mapInPandas(
        split, "source_key string, line_no int, place int, line string")
    records = classify_lines(texts).filter(F.col("status") == VALID)
    # The records of one line are few, so they are numbered as an array.
    per_line = records.groupBy("source_key", "line_no").agg(F.sort_array(F.collect_list(
        F.struct("place", "nct_id", "last_update_post_date", "record"))).alias("records"))
    return per_line.select("source_key", "line_no", F.posexplode("records").alias("n", "r")).select(
        "source_key", "line_no", (F.col("n") + 1).alias("record_no"), "r.nct_id", "r.last_update_post_date", "r.record")


def with_gain(records: DataFrame, studies: DataFrame) -> DataFrame:
    """Add ``gain``: what loading each record would add to the current studies."""
    stored = studies.select("nct_id", F.lit(True).alias("known"), F.col("last_update_post_date").alias("stored_date"))
    date = F.col("last_update_post_date")
    newer = date.isNotNull() & (F.col("stored_date").isNull() | (date > F.col("stored_date")))
    return records.join(stored, "nct_id", "left").select(
        "source_key", "line_no", "record_no", "nct_id", "last_update_post_date",
        F.when(F.col("known").isNull(), "lost study").when(newer, "newer version").otherwise("none").alias("gain"))
