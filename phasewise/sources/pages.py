"""Page files: writing documents as NDJSON pages, and reading the pages a load asks for.

Tasks write the final pages themselves, through ``pyarrow.fs``, which takes local paths and
the URIs of HDFS and the usual object stores.  A page is written under a hidden name and then moved, so
a task that is repeated after a lost executor replaces its pages by the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.sources.landing import PAGE_SUFFIX

# Returns the lines (source_key, line_no, line) of the pages with the given keys.
PageReader = Callable[[list[str]], DataFrame]

_LINES = "source_key string, line_no int, line string"
_SCHEME = r"^[A-Za-z0-9]+:(//[^/]*)?"


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    local = re.sub(r"^file:/+", "/", uri)
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", local))


def write_pages(documents: DataFrame, run_dir: str, page_size: int) -> DataFrame:
    """Write the texts in ``document`` into pages of at most ``page_size`` lines, in order of ``nct_id``.

    Returns ``page`` (file name) and ``records`` per written page; the pages are written when
    this result is computed, so compute it once.  Every task writes the pages of its own range
    of ids and names them ``page_<task><page>.ndjson``, five digits each: names ascend with the ids,
    no page is empty, and the number of tasks follows from the size of the data.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, folder = _filesystem(run_dir)
        written: list[tuple[str, int]] = []

        def save(lines: list[str]) -> None:
            name = f"page_{task.partitionId():05d}{len(written) + 1:05d}{PAGE_SUFFIX}"
            hidden = f"{folder}/_{name}.{task.taskAttemptId()}"
            with store.open_output_stream(hidden) as out:
                out.write("".join(line + "\n" for line in lines).encode())
            store.move(hidden, f"{folder}/{name}")
            written.append((name, len(lines)))

        store.create_dir(folder, recursive=True)
        page: list[str] = []
        for batch in batches:
            for line in batch.column(0).to_pylist():
                page.append(line)
                if len(page) == page_size:
                    save(page)
                    page = []
        if page:
            save(page)
        names, records = zip(*written) if written else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(records, pa.int64())],
                                         ["page", "records"])

    return (documents.repartitionByRange("nct_id").sortWithinPartitions("nct_id").select("document")
            .mapInArrow(write, "page string, records long"))


def _numbered_lines(files: DataFrame) -> DataFrame:
    """Split whole pages (source_key, value) into lines; each page is one row, so numbers are exact."""
    parts = F.split("value", "\n")
    # A page ends with a line break, which leaves one empty piece at the end.
    pieces = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("source_key", F.posexplode(pieces).alias("pos", "line")).select(
        "source_key", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_pages(spark: SparkSession, run_dir: str) -> DataFrame:
    """Lines of the page files directly under ``run_dir`` as (source_key, line_no, line), keyed by file name."""
    files = spark.read.option("pathGlobFilter", f"*{PAGE_SUFFIX}").text(run_dir, wholetext=True)
    return _numbered_lines(files.select(F.col("_metadata.file_name").alias("source_key"), "value"))


def _path_below(path: Column, root: str) -> Column:
    decoded = F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), _SCHEME, "")
    return F.substring(decoded, len(re.sub(_SCHEME, "", root)) + 2, 1 << 30)


def folder_reader(spark: SparkSession, root: str) -> PageReader:
    """Reads page files from the landing area under ``root``; only the files asked for are opened."""
    base = root.rstrip("/")

    def read(keys: list[str]) -> DataFrame:
        if not keys:
            return spark.createDataFrame([], _LINES)
        files = spark.read.text([f"{base}/{key}" for key in keys], wholetext=True)
        return _numbered_lines(files.select(_path_below(F.col("_metadata.file_path"), base).alias("source_key"), "value"))

    return read


def table_reader(lines: DataFrame) -> PageReader:
    """Reads pages from a table of landed lines; the keys reach its scan as a filter, which passes
    over the row groups of other pages."""
    return lambda keys: lines.filter(F.col("source_key").isin(keys))
