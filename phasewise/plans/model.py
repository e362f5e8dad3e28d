"""Input tables and the warehouse a full load of them produces."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.operators.children import CHILD_BUILDERS
from phasewise.operators.versions import current_documents, study_rows
from phasewise.sources.landing import DEFAULT_PREFIX, lines_of, page_files, page_lines

INPUT_TABLES = ["registry_lines", "landing_objects", "ledger_entries", "arrival_events",
                "dashboard_requests"]

PARSE_PARTITIONS = "spark.phasewise.parsePartitions"


@dataclass
class Landing:
    """The landing-side inputs: landed lines, the object listing, the ledger
    left by earlier loads, object-created notifications and logged dashboard
    requests.

    Landed lines are parsed in as many tasks as their scan has splits.  Where they
    lie in few large row groups, set ``spark.phasewise.parsePartitions`` in the
    session: they are then dealt to that many tasks first, whatever their size.
    """

    spark: SparkSession
    directory: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.directory}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        lines = self.table("registry_lines")
        tasks = self.spark.conf.get(PARSE_PARTITIONS, None)
        return lines.repartition(int(tasks)) if tasks else lines

    @property
    def listing(self) -> DataFrame:
        return self.table("landing_objects")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger_entries")

    @property
    def events(self) -> DataFrame:
        return self.table("arrival_events")

    @property
    def requests(self) -> DataFrame:
        return self.table("dashboard_requests")


def as_timestamp(value: dt.datetime | str | None) -> Column:
    """A load time as a timestamp literal; None means now, one time for everything the load writes."""
    return F.lit(value or dt.datetime.now(dt.timezone.utc)).cast("timestamp")


class FullLoad:
    """The warehouse produced by loading every page file, in key order, into
    an empty warehouse, built lazily from the landed lines.

    With ``listed`` the page files are the listed ``.ndjson`` keys under the
    prefix; without it every landed line of a key ending in ``.ndjson``.
    """

    def __init__(self, landing: Landing, *, listed: bool = True, prefix: str = DEFAULT_PREFIX,
                 load_ts: dt.datetime | str | None = None):
        self.landing = landing
        self.listed = listed
        self.prefix = prefix
        self.load_ts = as_timestamp(load_ts)

    @cached_property
    def lines(self) -> DataFrame:
        if self.listed:
            return lines_of(self.landing.lines, page_files(self.landing.listing, self.prefix))
        return page_lines(self.landing.lines)

    @cached_property
    def documents(self) -> DataFrame:
        return current_documents(self.lines)

    @cached_property
    def studies(self) -> DataFrame:
        """Study rows plus ``site_countries``, the distinct countries of each
        study's sites, so that reports needing both read one parse."""
        return study_rows(self.documents, self.load_ts, with_sites=True)

    @property
    def sites(self) -> DataFrame:
        """(nct_id, country) per distinct known site country, from ``studies``."""
        return self.studies.select("nct_id", F.explode("site_countries").alias("country"))

    def child(self, name: str) -> DataFrame:
        return CHILD_BUILDERS[name](self.documents.select("nct_id", "doc"))

    @property
    def locations(self) -> DataFrame:
        return self.child("study_locations")


class StoredTables:
    """The tables of a loaded warehouse, read from its current snapshot; the
    same interface as ``FullLoad`` for the reports."""

    def __init__(self, warehouse):
        self.warehouse = warehouse
        self.snapshot = warehouse.current()
        if self.snapshot is None:
            raise RuntimeError(f"no committed load in {warehouse.root}")

    @cached_property
    def studies(self) -> DataFrame:
        return self.warehouse.table("studies", self.snapshot)

    def child(self, name: str) -> DataFrame:
        return self.warehouse.table(name, self.snapshot)

    @property
    def locations(self) -> DataFrame:
        return self.child("study_locations")

    @property
    def sites(self) -> DataFrame:
        return self.locations
