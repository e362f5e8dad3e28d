"""Publishing the warehouse into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from phasewise.schemas import DATA_TABLES


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> DataFrame:
    """Append the warehouse tables to ``url``, the parent table first.

    Every executor writes its partitions over its own connection in batches
    of ``batch_size`` rows, so the database must be reachable from every
    worker.  An empty table writes nothing.  Returns one row per table with
    the rows written.
    """
    spark = tables["studies"].sparkSession
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    written = []
    for name in DATA_TABLES:
        df = tables[name]
        rows = df.count()
        if rows:
            df.write.jdbc(url, name, mode="append", properties=props)
        written.append((name, rows))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")
