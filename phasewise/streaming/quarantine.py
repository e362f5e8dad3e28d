"""Quarantining rejected lines as landed lines stream in.

The file sink commits each micro-batch's files through its own log, so every
rejected line lands in the quarantine table exactly once, across restarts
and replays alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phasewise.sources.ndjson import MALFORMED, MISSING_ID, classify_lines


def rejected_stream(lines: DataFrame) -> DataFrame:
    return (
        classify_lines(lines)
        .filter(F.col("status").isin(MALFORMED, MISSING_ID))
        .select("source_key", "line_no", F.col("status").alias("reason"), "line")
    )


def start_quarantine(lines: DataFrame, table_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    writer = (
        rejected_stream(lines).writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
