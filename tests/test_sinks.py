"""Sinks: rewrites that keep the old table until the new one is whole, and bucketed tables."""

import glob

import pytest
from pyspark.sql import functions as F

from martforge.session import new_work_dir
from martforge.sources.sinks import clustered_write, publish_table, replace_table


def test_replace_table_reads_itself(spark):
    path = f"{new_work_dir(spark, 'test-sinks')}/t"
    publish_table(spark.createDataFrame([(1,), (2,)], "v int"), path)
    doubled = spark.read.parquet(path).selectExpr("v * 2 as v")
    out = replace_table(doubled, path)
    assert sorted(r["v"] for r in out.collect()) == [2, 4]


def test_failed_rewrite_leaves_the_table(spark):
    path = f"{new_work_dir(spark, 'test-sinks')}/t"
    publish_table(spark.createDataFrame([(1,), (2,)], "v int"), path)
    with pytest.raises(Exception):
        replace_table(spark.read.parquet(path).select(F.raise_error(F.lit("stop")).cast("int").alias("v")), path)
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_each_bucket_is_one_sorted_file(spark):
    path = f"{new_work_dir(spark, 'test-buckets')}/t"
    rows = spark.range(2000).select((F.col("id") % 97).alias("c"), F.xxhash64("id").alias("d")).repartition(7)
    table = clustered_write(rows, "test_buckets_" + path.rsplit("-", 1)[-1].split("/")[0], path, "c", "d", 5)
    files = glob.glob(path.replace("file:", "") + "/part-*.parquet")
    assert len(files) == 5 and table.count() == 2000
    for file in files:
        values = [r["d"] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert values == sorted(values)
