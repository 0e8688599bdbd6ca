"""Where models land: views, Parquet tables, clustered and compacted tables.

All writes are full rewrites of their target, which keeps its old rows until
the new ones are complete. Tables that a
job keeps between runs are in ``runs.py``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Ids and hashed keys make up most of the tables; Spark's default codec hardly shrinks them.
CODEC = "zstd"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """A named result that stores no data (a staging or intermediate model)."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    read_back: bool = True,
) -> DataFrame | None:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    if mode == "overwrite":
        replace_table(df, path)
    else:
        df.write.mode(mode).parquet(path, compression=CODEC)
    return df.sparkSession.read.parquet(path) if read_back else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df``, even when ``df`` reads ``path``.

    The new table is written beside the old one and only then takes its name;
    the old one is kept under another name. If the write fails, the old table
    is still in place; if the run ends between the two renames, it lies beside
    it and readers fail instead of seeing an empty table.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    run = uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}__new-{run}", compression=CODEC)
    if path_exists(spark, path):
        _rename(spark, path, f"{path}__replaced-{run}")
    _rename(spark, f"{path}__new-{run}", path)
    return spark.read.parquet(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def clustered_write(
    df: DataFrame,
    table_name: str,
    path: str,
    cluster_by: str,
    sort_by: str,
    buckets: int,
) -> DataFrame:
    """Store ``df`` as a table hashed into ``buckets`` by ``cluster_by`` and
    sorted by ``sort_by`` within each bucket.

    Reading it back through the catalog keeps the bucketing, so a later
    aggregate or join on ``cluster_by`` with the same bucket count reads the
    table without shuffling it.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    (
        df.repartition(buckets, cluster_by)  # as the buckets are, so each one is a single sorted file
        .write.mode("overwrite")
        .bucketBy(buckets, cluster_by)
        .sortBy(sort_by)
        .option("path", path)
        .saveAsTable(table_name)
    )
    return spark.table(table_name)


def compact_and_analyze(
    df: DataFrame,
    table_name: str,
    path: str,
    sort_by: str,
    target_files: int,
) -> DataFrame:
    """Rewrite ``df`` as ``target_files`` range-partitioned files sorted by
    ``sort_by``, register it, and refresh table and column statistics so the
    optimizer sizes joins from fresh numbers. Rows do not change."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    (
        df.repartitionByRange(target_files, sort_by)
        .sortWithinPartitions(sort_by)
        .write.mode("overwrite")
        .option("path", path)
        .saveAsTable(table_name)
    )
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(table_name)
