"""Studies per status, kept current while landed lines stream in.

Per study the state store holds the winning version seen so far (greatest
source key, then latest update date, then greatest line hash) and its
status.  When a new line beats the stored version, the operator emits -1
for the old status and +1 for the new one; each micro-batch adds its deltas
to a small counts table, published as a snapshot tagged with the batch id so
that a replayed batch is not counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from phasewise.functions.coerce import json_scalar_text
from phasewise.plans.warehouse import Warehouse
from phasewise.schemas import IDENTITY_DDL
from phasewise.sources.landing import PAGE_SUFFIX
from phasewise.sources.ndjson import VALID, classify_lines

STREAM_NAME = "status_counts"
_STATUS_DDL = IDENTITY_DDL.replace(
    "statusModule: STRUCT<", "statusModule: STRUCT<overallStatus: VARIANT, ")
_STATE = "source_key string, update_day double, line_hash string, status string"
_OUT = "label string, delta bigint"


def versions(lines: DataFrame) -> DataFrame:
    """Valid records of page files with the fields that rank versions."""
    c = classify_lines(lines.filter(F.col("source_key").endswith(PAGE_SUFFIX)), _STATUS_DDL)
    return c.filter(F.col("status") == VALID).select(
        "nct_id", "source_key",
        F.coalesce(F.unix_date("last_update_post_date").cast("double"), F.lit(float("-inf"))).alias("update_day"),
        F.sha2("line", 256).alias("line_hash"),
        json_scalar_text(F.col("doc.protocolSection.statusModule.overallStatus")).alias("overall_status"),
    )


def _advance_function():
    """The per-study state update, built here so it ships to workers by value."""

    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Fold the study's rows chunk by chunk: memory stays bounded however
        # many copies of one study a micro-batch brings.
        best = None
        for chunk in batches:
            top = chunk.sort_values(["source_key", "update_day", "line_hash"], ascending=False).iloc[0]
            rank = (top["source_key"], float(top["update_day"]), top["line_hash"])
            if best is None or rank > best[0]:
                best = (rank, top["overall_status"])
        if best is None:
            return
        candidate, status = best
        changed = True
        if state.exists:
            stored = state.get
            changed = candidate > (stored[0], stored[1], stored[2])
            if changed:
                yield pd.DataFrame({"label": [stored[3]], "delta": [-1]})
        if changed:
            state.update((candidate[0], candidate[1], candidate[2], status))
            yield pd.DataFrame({"label": [status], "delta": [1]})

    return advance


def status_deltas(lines: DataFrame) -> DataFrame:
    return versions(lines).groupBy("nct_id").applyInPandasWithState(
        _advance_function(), _OUT, _STATE, "update", GroupStateTimeout.NoTimeout)


def add_deltas(counts: Warehouse, deltas: DataFrame, batch_id: int) -> None:
    if counts.stream_progress(STREAM_NAME) >= batch_id:
        return
    current = counts.table("status_counts")
    merged = (
        current.unionByName(deltas.select("label", F.col("delta").alias("value")))
        .groupBy("label").agg(F.sum("value").cast("bigint").alias("value"))
        .filter(F.col("value") != 0)
    )
    writer = counts.begin()
    writer.write("status_counts", merged)
    writer.commit({}, (STREAM_NAME, batch_id))


def start_status_counts(lines: DataFrame, counts: Warehouse, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (
        status_deltas(lines).writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: add_deltas(counts, batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
