"""Publishing over JDBC: order, batching and empty tables, with the writer
recorded instead of a database."""

from pyspark.sql import DataFrameWriter

from phasewise.plans.publish import export_jdbc
from phasewise.schemas import DATA_TABLES, table_schema


def test_parent_first_batched_and_empty_tables_skipped(spark, monkeypatch):
    calls = []

    def record(self, url, table, mode=None, properties=None):
        calls.append((table, mode, dict(properties or {})))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record)
    tables = {name: spark.createDataFrame([], table_schema(name)) for name in DATA_TABLES}
    tables["studies"] = spark.createDataFrame([("NCT1",), ("NCT2",)], "nct_id string")
    tables["study_phases"] = spark.createDataFrame([("NCT1", "PHASE1")], "nct_id string, phase string")
    out = dict(map(tuple, export_jdbc(tables, "jdbc:example://warehouse", {"user": "u"}, batch_size=500).collect()))
    assert [c[0] for c in calls] == ["studies", "study_phases"]
    assert all(c[1] == "append" and c[2]["batchsize"] == "500" and c[2]["user"] == "u" for c in calls)
    assert out == {name: (2 if name == "studies" else 1 if name == "study_phases" else 0) for name in DATA_TABLES}
