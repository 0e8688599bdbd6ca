"""Table maintenance: compact a table into fewer sorted files and refresh its
statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.session import new_work_dir
from martforge.sources.sinks import compact_and_analyze, publish_table
from martforge.sources.tables import Sources

# Rough bytes per output file a compaction aims for.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact_table(spark: SparkSession, table_path: str, table_name: str, target_path: str,
                  sort_by: str, target_files: int) -> DataFrame:
    """Rewrite the table at ``table_path`` into ``target_files`` files sorted
    by ``sort_by`` at ``target_path`` and refresh its statistics."""
    return compact_and_analyze(
        spark.read.parquet(table_path), table_name, target_path, sort_by, target_files
    )


def files_for(spark: SparkSession, path: str) -> int:
    """Number of files a compaction of ``path`` should produce."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    return max(1, -(-size // TARGET_FILE_BYTES))


def run_compact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw order items as a table, then compact it sorted by order id."""
    work = new_work_dir(spark, "compact-items")
    stored = f"{work}/raw_order_items"
    publish_table(
        Sources(spark, source_dir).raw_order_items, stored, read_back=False
    )
    name = "raw_order_items_" + work.rsplit("-", 1)[-1]
    return compact_table(
        spark, stored, name, f"{work}/{name}", "order_id", files_for(spark, stored)
    )


# Equivalent SQL (DuckDB): compaction changes files, not rows.
COMPACTED_ORDER_ITEMS_SQL = "select id, order_id, sku from raw_order_items"
