"""Helpers the operators share: reading tables, saving steps, per-text workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from phasewise.plans.workspace import job_folder

SLICE_ROWS = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor repeats only what follows the step.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, step)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text_result(
    docs: DataFrame,
    text_col: str,
    name: str,
    result: T.DataType,
    make: Callable[[], Callable[[list[str]], list | pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """Add the column ``name``, computed from the whole texts in Python workers.

    ``make`` is called once per task and returns a function from a list of
    texts (null as the empty text) to one result per text.  Every other column
    is kept as it is, the text only with ``keep_text``; a column already called
    ``name`` is replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() != name.lower() or c == text_col])
    at = kept.columns.index(text_col)
    stay = [i for i, c in enumerate(kept.columns) if c.lower() != name.lower() and (keep_text or i != at)]
    schema = T.StructType([kept.schema.fields[i] for i in stay] + [T.StructField(name, result)])
    arrow_type = to_arrow_type(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = work([t or "" for t in part.column(at).to_pylist()])
                if not isinstance(found, pa.Array):
                    found = pa.array(found, arrow_type)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in stay), found], names=schema.names)

    return kept.mapInArrow(run, schema)
