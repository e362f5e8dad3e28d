"""What a load changed: two snapshots of a warehouse compared study by study."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.operators.children import CHILD_BUILDERS
from phasewise.plans.warehouse import Snapshot, Warehouse
from phasewise.schemas import table_schema


def _replaced(name: str, before: Snapshot | None, after: Snapshot) -> set[str]:
    """The partitions of a table that differ between two snapshots; only these are read."""
    old, new = before.tables.get(name, {}) if before else {}, after.tables.get(name, {})
    return {part for part in old.keys() | new.keys() if old.get(part) != new.get(part)}


def study_changes(warehouse: Warehouse, before: Snapshot | None, after: Snapshot | None) -> DataFrame:
    """One row per study that a load between two snapshots wrote.

    ``change`` is 'new', 'changed' or 'same'; ``changed_columns`` and ``changed_tables`` list in
    ascending order the columns of ``studies`` and the child tables that differ, and are empty unless
    the study changed.  Rows of a child table are compared as a multiset.
    """
    spark = warehouse.spark
    columns = [c for c in table_schema("studies").fieldNames() if c not in ("nct_id", "created_at", "updated_at")]
    if after is None or (before is not None and before.number == after.number):
        return spark.createDataFrame([], "nct_id string, change string, changed_columns array<string>,"
                                         " changed_tables array<string>")

    def rows(name: str, snapshot: Snapshot | None) -> DataFrame:
        if snapshot is None:
            return spark.createDataFrame([], table_schema(name))
        return warehouse.table(name, snapshot, _replaced(name, before, after))

    old = rows("studies", before).select("nct_id", F.col("updated_at").alias("old_updated_at"),
                                         F.struct(*columns).alias("old"))
    written = rows("studies", after).join(old, "nct_id", "left").filter(
        ~F.col("updated_at").eqNullSafe(F.col("old_updated_at")))
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(columns)]),
                         lambda c: c.isNotNull())
    studies = written.select("nct_id", F.col("old").isNull().alias("is_new"), differing.alias("changed_columns"))

    sides = [rows(name, snapshot).select("nct_id", F.lit(name).alias("of"), F.sha2(F.to_json(F.struct("*")), 256).alias("row"),
                                         F.lit(count).alias("n"))
             for name in CHILD_BUILDERS for snapshot, count in ((before, -1), (after, 1))]
    tables = (reduce(DataFrame.unionByName, sides).groupBy("nct_id", "of", "row").agg(F.sum("n").alias("n")).filter("n <> 0")
              .groupBy("nct_id").agg(F.sort_array(F.collect_set("of")).alias("changed_tables")))
    none = F.array().cast("array<string>")
    return studies.join(tables, "nct_id", "left").withColumn("changed_tables", F.coalesce("changed_tables", none)).select(
        "nct_id",
        F.when(F.col("is_new"), "new").when((F.size("changed_columns") > 0) | (F.size("changed_tables") > 0), "changed")
        .otherwise("same").alias("change"),
        *[F.when(F.col("is_new"), none).otherwise(F.col(c)).alias(c) for c in ("changed_columns", "changed_tables")])
