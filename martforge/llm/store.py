"""Tables that cut a job's lineage, kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.session import shared_dir
from martforge.sources.sinks import remove_own_path


class Scratch:
    """Parquet tables below one new folder in the session's shared checkpoint folder.

    A lost executor then costs the tasks it was running, not the stages before.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
        self.count = 0
        self.paths: dict[int, str] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path)
        stored = self.spark.read.schema(frame.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object stored and that nothing reads any more."""
        remove_own_path(self.spark, self.paths.pop(id(stored)))
