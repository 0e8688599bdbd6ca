"""Tables that a job keeps between runs.

Spark writes every table of a run to a new folder, ``<table>/run=<run>``. The
last one is the small table ``included``, which lists what the run's tables
hold, such as the loads applied so far. Only runs with this table count, so a
run that fails leaves everything as it was, and nothing is ever overwritten.

Most tables are written whole, and readers take the newest run's. Tables that
only grow are written in parts, and readers take the parts of all runs. A
storage rule may expire older runs of the first kind.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.sinks import CODEC, folder_names, path_exists

INCLUDED = "included"


class TableRuns:
    """The complete runs below ``folder``, and a new one that ``finish`` completes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        names = [name.removeprefix("run=") for name in folder_names(spark, f"{self.folder}/{INCLUDED}")]
        self.complete = sorted(name for name in names if path_exists(spark, f"{self._path(INCLUDED, name)}/_SUCCESS"))
        self._start()

    def _start(self) -> None:
        self.newest = self.complete[-1] if self.complete else None
        number = int(self.newest.split("-")[0]) + 1 if self.newest else 1
        self.name = f"{number:08d}-{uuid.uuid4().hex[:8]}"

    def _path(self, table: str, run: str) -> str:
        return f"{self.folder}/{table}/run={run}"

    def read(self, table: str) -> DataFrame | None:
        """The newest run's table; None before the first run."""
        return self.spark.read.parquet(self._path(table, self.newest)) if self.newest else None

    def read_parts(self, table: str, after: str = "") -> DataFrame | None:
        """The parts of all runs after the given one, with their ``run``; None if there are none.

        Runs sort by their number.
        """
        paths = [self._path(table, run) for run in self.complete if run > after]
        return self.spark.read.option("basePath", f"{self.folder}/{table}").parquet(*paths) if paths else None

    def included(self) -> dict[str, int]:
        """What the newest run's tables hold, with row counts."""
        rows = self.read(INCLUDED)
        return {} if rows is None else {r["name"]: r["row_count"] for r in rows.collect()}

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table, or this run's part of it, and return what was written."""
        rows.write.parquet(self._path(table, self.name), compression=CODEC)
        return self.spark.read.schema(rows.schema).parquet(self._path(table, self.name))

    def finish(self, included: Mapping[str, int]) -> None:
        """Make this run's tables the newest ones."""
        self.write(INCLUDED, self.spark.createDataFrame(list(included.items()), "name string, row_count long").coalesce(1))
        self.complete.append(self.name)
        self._start()
