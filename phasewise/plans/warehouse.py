"""A warehouse of Parquet tables published as snapshots.

Every table is split into a fixed number of partitions by the hash of its key, with one
folder each.  A load writes only the partitions that hold its keys, into a new snapshot
folder ``snapshot=NNNNNNNN``, and then a commit marker that lists for every table where
each partition lives.  Readers only see the newest snapshot with a marker, so a load that stops
part-way publishes nothing: a rerun starts again from the last committed snapshot and
reloads the files whose data was written but not ledgered.

``studies`` and its child tables share the key ``nct_id`` and the number of partitions.  A load
reads them as bucketed tables, so Spark joins stored rows with the loaded ids where they lie,
without moving them.

Choose ``partitions`` when the warehouse is created: several times as many as a usual load
has studies lets it leave most of the tables alone, while a partition should still hold some
megabytes.  The layout assumes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.plans.workspace import job_folder
from phasewise.schemas import DATA_TABLES, TABLE_DDL, TABLE_KEYS, table_schema

COMMIT_MARKER = "_COMMITTED"
PARTITIONS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders under ``path``."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


@dataclass
class Snapshot:
    """One committed snapshot: the folder of every partition of each table, and what the load did."""

    number: int
    tables: dict[str, dict[str, str]]
    info: dict = field(default_factory=dict)


class Warehouse:
    """The study warehouse under ``root``.

    ``seed_ledger`` is the file ledger an empty warehouse starts from (entries
    left by earlier loads elsewhere); it may be None.  ``partitions`` counts
    when the first snapshot is written; later ones keep its number.
    """

    def __init__(self, spark: SparkSession, root: str, seed_ledger: DataFrame | None = None,
                 partitions: int = PARTITIONS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_ledger = seed_ledger
        self.partitions = partitions
        self.written: list[str] = []

    # -- reading ---------------------------------------------------------

    def snapshot_path(self, number: int) -> str:
        return f"{self.root}/snapshot={number:08d}"

    def current(self) -> Snapshot | None:
        for number in sorted((int(n) for n in _children(self.spark, self.root, "snapshot=")), reverse=True):
            fs, marker = _fs(self.spark, f"{self.snapshot_path(number)}/{COMMIT_MARKER}")
            if fs.exists(marker):
                stream = fs.open(marker)
                try:
                    text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                        stream, "UTF-8")
                finally:
                    stream.close()
                meta = json.loads(text)
                return Snapshot(number, meta["tables"], meta.get("info", {}))
        return None

    def table(self, name: str, snapshot: Snapshot | None = None, parts: set[str] | None = None) -> DataFrame:
        """A table, or some partitions of it, as of ``snapshot`` (default: the current one); empty,
        or the seed ledger, before any load."""
        snap = snapshot if snapshot is not None else self.current()
        if snap is not None and name in snap.tables:
            folders = [f for part, f in snap.tables[name].items() if parts is None or part in parts]
            if folders:
                return self.spark.read.schema(table_schema(name)).parquet(*folders)
        elif name == "processed_files" and self.seed_ledger is not None:
            return self.seed_ledger.select(
                F.col("source_key").cast("string"),
                F.col("studies_upserted").cast("int"),
                F.col("processed_at").cast("timestamp"),
            )
        return self.spark.createDataFrame([], table_schema(name))

    def create_tables(self) -> Snapshot:
        """Create the warehouse tables if absent (safe to repeat).

        A warehouse without a committed snapshot gets a first one holding the
        empty data tables, the quarantine and the file ledger (the seed
        ledger when there is one); an existing warehouse is left as it is.
        """
        current = self.current()
        if current is not None:
            return current
        writer = self.begin()
        for name in [*DATA_TABLES, "rejected_lines", "processed_files"]:
            writer.write(name, self.table(name))
        return writer.commit({"created": True})

    # -- writing ---------------------------------------------------------

    def begin(self) -> SnapshotWriter:
        numbers = _children(self.spark, self.root, "snapshot=")
        return SnapshotWriter(self, max(map(int, numbers), default=0) + 1, self.current())

    def stream_progress(self, stream: str) -> int:
        """Last micro-batch of ``stream`` committed into this warehouse (-1 if none)."""
        snap = self.current()
        return int(snap.info.get("streams", {}).get(stream, -1)) if snap else -1

    def retire_superseded(self) -> list[str]:
        """Remove the partitions that this object has written and a later load has replaced.

        Folders left by other runs stay; readers must have finished with the older snapshots.
        """
        snap = self.current()
        used = {folder for folders in snap.tables.values() for folder in folders.values()} if snap else set()
        retired = [folder for folder in self.written if folder not in used]
        for folder in retired:
            fs, path = _fs(self.spark, folder)
            fs.delete(path, True)
        self.written = [folder for folder in self.written if folder in used]
        return retired


class SnapshotWriter:
    """Writes the changed partitions of one new snapshot, then commits it."""

    def __init__(self, warehouse: Warehouse, number: int, base: Snapshot | None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.base = base
        self.path = warehouse.snapshot_path(number)
        self.number = number
        self.partitions: int = base.info["partitions"] if base else warehouse.partitions
        self.tables: dict[str, dict[str, str]] = dict(base.tables) if base else {}
        self.streams: dict[str, int] = dict(base.info.get("streams", {})) if base else {}
        self._scratch: str | None = None
        self._registered: list[str] = []

    def staging(self, name: str) -> str:
        """A folder for intermediate results of this load, outside the warehouse."""
        if self._scratch is None:
            self._scratch = job_folder(self.spark, "load")
        return f"{self._scratch}/{name}"

    def discard_staging(self, *names: str) -> None:
        """Remove intermediate results that this load wrote and no longer needs."""
        for name in names:
            fs, path = _fs(self.spark, self.staging(name))
            fs.delete(path, True)

    # -- partitions --------------------------------------------------------

    def part_of(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self.partitions))

    def parts_of(self, rows: DataFrame, key: str) -> set[str]:
        """The partitions that rows belong to; there are at most ``partitions``."""
        return {str(r[0]) for r in rows.select(self.part_of(key)).distinct().collect()}

    def _save(self, df: DataFrame, key: str, folder: str) -> str:
        """Write ``df`` with one folder per partition; returns its name in the session's catalog."""
        name = f"phasewise_{uuid.uuid4().hex}"
        self._registered.append(name)
        (df.withColumn("part", self.part_of(key)).write.format("parquet").partitionBy("part")
         .bucketBy(self.partitions, key).option("path", folder).saveAsTable(name))
        return name

    def stage(self, name: str, df: DataFrame, key: str) -> tuple[DataFrame, set[str]]:
        """Save an intermediate table in the layout of the stored ones; returns it and its partitions."""
        folder = self.staging(name)
        saved = self.spark.table(self._save(df.repartition(self.partitions, key), key, folder))
        return saved.drop("part"), set(_children(self.spark, folder, "part="))

    def stored(self, name: str, parts: set[str]) -> DataFrame | None:
        """The stored rows of some partitions as a bucketed table, or None where there are none."""
        folders = {part: f for part, f in self.tables.get(name, {}).items() if part in parts}
        if not folders:
            return None
        table, key = f"phasewise_{uuid.uuid4().hex}", TABLE_KEYS[name]
        self._registered.append(table)

        def quoted(path: str) -> str:
            return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"

        self.spark.sql(f"CREATE TABLE {table} ({TABLE_DDL[name]}, part INT) USING parquet PARTITIONED BY (part)"
                       f" CLUSTERED BY ({key}) INTO {self.partitions} BUCKETS LOCATION {quoted(self.staging(table))}")
        self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"PARTITION (part={part}) LOCATION {quoted(folder)}" for part, folder in folders.items()))
        return self.spark.table(table).drop("part")

    def release(self) -> None:
        """Take the tables of this load out of the session's catalog; their files stay."""
        while self._registered:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._registered.pop()}")

    # -- tables --------------------------------------------------------------

    def write(self, name: str, df: DataFrame, parts: set[str] | None = None, aligned: bool = False) -> None:
        """Write a whole table, or the new content of some partitions; the others stay where they are.

        ``aligned`` rows already lie in as many pieces as there are partitions, by the hash of the key.
        """
        target, key = f"{self.path}/{name}", TABLE_KEYS.get(name)
        if key is None:
            df.write.mode("errorifexists").parquet(target)
            self.tables[name] = {"": target}
            self.warehouse.written.append(target)
            return
        self._save(df if aligned else df.repartition(self.partitions, key), key, target)
        new = {part: f"{target}/part={part}" for part in _children(self.spark, target, "part=")}
        kept = {} if parts is None else {p: f for p, f in self.tables.get(name, {}).items() if p not in parts}
        self.tables[name] = {**kept, **new}
        self.warehouse.written.extend(new.values())

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Replace the stored rows that share a key with ``rows``, and add ``rows``."""
        key = TABLE_KEYS[name]
        parts = None if name not in self.tables else self.parts_of(rows, key)
        current = self.warehouse.table(name, self.base, parts)
        self.write(name, current.join(rows.select(key), key, "left_anti").unionByName(rows), parts)

    def write_all(self, tables: dict[str, tuple[DataFrame, set[str]]]) -> None:
        """Write the partitions of independent tables as concurrent Spark jobs (one driver thread
        each), so their fixed per-job costs overlap; returns when all are written."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            for future in [pool.submit(self.write, name, df, parts, True) for name, (df, parts) in tables.items()]:
                future.result()

    def commit(self, info: dict, stream: tuple[str, int] | None = None) -> Snapshot:
        """Publish the snapshot; ``stream`` records (name, micro-batch id) progress."""
        if stream is not None:
            self.streams[stream[0]] = stream[1]
        info = {**info, "streams": self.streams, "partitions": self.partitions}
        fs, marker = _fs(self.spark, f"{self.path}/{COMMIT_MARKER}")
        out = fs.create(marker, False)
        try:
            out.write(bytearray(json.dumps({"tables": self.tables, "info": info}).encode("utf-8")))
        finally:
            out.close()
        return Snapshot(self.number, dict(self.tables), info)
