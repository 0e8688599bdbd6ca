"""Type 2 history: the one-plan extract replay against a per-extract loop."""

import pytest
from pyspark.sql import functions as F
from martforge.plans import subs


def _sorted(rows):
    return sorted(rows, key=str)


def test_history_laws(spark, sf_dir):
    hist = subs.run_snapshot(spark, sf_dir)
    assert hist.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("o")).where("o > 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlaps = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit("9999-01-01").cast("timestamp_ntz"))))
    assert overlaps.count() == 0


def test_current_and_as_of(spark, sf_dir):
    hist = subs.run_snapshot(spark, sf_dir)
    cur = subs.run_snapshot_current(spark, sf_dir)
    assert cur.count() == hist.where("valid_to is null").count()
    assert cur.groupBy("customer_id").count().where("count > 1").count() == 0
    at = subs.run_snapshot_as_of(spark, sf_dir)
    assert at.groupBy("customer_id").count().where("count > 1").count() == 0
    assert at.where("valid_from > timestamp_ntz'2026-01-15 00:00:00'").count() == 0
