"""Tables that jobs keep between runs: complete runs, failed runs, late rows and new columns."""

import pytest
from pyspark.sql import functions as F

from martforge.plans import subs
from martforge.session import new_work_dir
from martforge.sources.runs import TableRuns
from martforge.sources.tables import Sources


def test_only_complete_runs_count(spark):
    folder = new_work_dir(spark, "test-runs")
    runs = TableRuns(spark, folder)
    assert runs.newest is None and runs.read("t") is None and runs.read_parts("t") is None and runs.included() == {}
    runs.write("t", spark.range(3))
    assert TableRuns(spark, folder).newest is None
    runs.finish({"a": 3})
    failed = TableRuns(spark, folder)
    failed.write("t", spark.range(7))  # a run that ends before it is complete
    later = TableRuns(spark, folder)
    assert later.read("t").count() == 3 and later.included() == {"a": 3}
    later.write("t", spark.range(10, 12))
    later.finish({"a": 3, "b": 2})
    runs = TableRuns(spark, folder)
    assert runs.read("t").count() == 2 and runs.read_parts("t").count() == 5
    assert {r["id"] for r in runs.read_parts("t", after=runs.complete[0]).collect()} == {10, 11}
    assert runs.included() == {"a": 3, "b": 2}


def _loads(raw):
    return sorted(r[0] for r in raw.select("loaded_at").distinct().collect())


def test_failed_merge_keeps_every_row(spark, small_dir, monkeypatch):
    raw = Sources(spark, small_dir).raw_orders
    folder = new_work_dir(spark, "test-failed-merge")
    first = subs.merge_latest_versions(spark, raw.where(F.col("loaded_at") <= _loads(raw)[200]), folder).count()
    with monkeypatch.context() as patch:
        patch.setattr(TableRuns, "finish", lambda self, included: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            subs.merge_latest_versions(spark, raw, folder)
    assert TableRuns(spark, folder).read(subs.CURRENT_ORDERS).count() == first
    assert subs.merge_latest_versions(spark, raw, folder).count() == raw.select("id").distinct().count()


def test_late_rows_are_merged_or_named(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    on_time = raw.where(F.pmod(F.xxhash64("id"), F.lit(16)) != 0)
    folder = new_work_dir(spark, "test-late")
    assert subs.merge_latest_versions(spark, on_time, folder).count() < raw.select("id").distinct().count()
    assert subs.merge_latest_versions(spark, raw, folder).count() == raw.select("id").distinct().count()
    state = new_work_dir(spark, "test-late-fact")
    fact = subs.maintain_daily_fact(spark, on_time, state).count()
    with pytest.raises(subs.LateRows, match="20"):
        subs.maintain_daily_fact(spark, raw, state)
    assert subs.read_fact(spark, state).count() == fact
    refreshed = subs.refresh_daily_fact(spark, raw, state)
    assert refreshed.count() == subs.full_refresh(raw).count()
    assert subs.maintain_daily_fact(spark, raw, state).count() == refreshed.count()


def test_new_columns_and_few_scans_in_a_daily_run(spark, small_dir, monkeypatch):
    raw = Sources(spark, small_dir).raw_orders
    state = new_work_dir(spark, "test-new-columns")
    before = subs.maintain_daily_fact(spark, raw.where(F.col("loaded_at") < _loads(raw)[-1]), state)
    plans = []
    replay = subs.replay_loads

    def watched(*args, **kwargs):
        result = replay(*args, **kwargs)
        plans.append(str(result.cached[0]._jdf.queryExecution().optimizedPlan()))
        return result

    monkeypatch.setattr(subs, "replay_loads", watched)
    fact = subs.maintain_daily_fact(spark, raw, state, more={"largest_order_usd": F.max("gross_amount_usd")})
    assert fact.columns == [*before.columns, "largest_order_usd"]
    assert 0 < fact.where("largest_order_usd is not null").count() < fact.count()
    # the order versions are cached from two scans of the log; the third one counts the rows of each load
    assert plans[0].count("FileScan parquet") == 2
