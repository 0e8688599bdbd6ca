"""Incremental fact maintenance: the one-plan replay against a load-by-load
loop, persistence across runs, reruns, range replacement and schema growth."""

import decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators.incremental import DuplicateBatchKey
from martforge.plans import subs
from martforge.session import new_work_dir
from martforge.sources.runs import TableRuns
from martforge.sources.tables import RAW_SCHEMAS, Sources
from tests import brute
from tests.oracle import assert_same_rows, duck, rows_of_spark


def _norm_fact(rows):
    out = []
    for r in rows:
        r = list(r)
        if isinstance(r[4], decimal.Decimal):
            r[4] = r[4].normalize()
        out.append(tuple(r))
    return sorted(out, key=str)


def _raw_rows(spark, source):
    return [r.asDict() for r in Sources(spark, source).raw_orders.collect()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_equals_load_by_load(spark, request, which):
    source = request.getfixturevalue(which)
    expected = brute.incremental_fact(_raw_rows(spark, source))
    got = subs.run_incremental(spark, source)
    assert _norm_fact(rows_of_spark(got)) == _norm_fact(expected.values())


def test_two_runs_equal_one(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    split = loads[len(loads) // 3]
    state = new_work_dir(spark, "test-two-runs")
    subs.maintain_daily_fact(spark, raw.where(F.col("loaded_at") <= split), state)
    two = subs.maintain_daily_fact(spark, raw, state)
    one = subs.run_incremental(spark, small_dir)
    assert sorted(map(str, rows_of_spark(two))) == sorted(map(str, rows_of_spark(one)))
    # a rerun of the same loads changes nothing
    again = subs.maintain_daily_fact(spark, raw, state)
    assert sorted(map(str, rows_of_spark(again))) == sorted(map(str, rows_of_spark(one)))


def test_daily_runs_match_loop(spark, small_dir):
    """Ten separate daily runs through the stored fact equal the loop."""
    raw = Sources(spark, small_dir).raw_orders
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    state = new_work_dir(spark, "test-daily")
    cut = loads[-10]
    subs.maintain_daily_fact(spark, raw.where(F.col("loaded_at") < cut), state)
    for load in loads[-10:]:
        fact = subs.maintain_daily_fact(spark, raw.where(F.col("loaded_at") <= load), state)
    expected = brute.incremental_fact(_raw_rows(spark, small_dir))
    assert _norm_fact(rows_of_spark(fact)) == _norm_fact(expected.values())


def test_full_refresh_matches_sql(spark, sf_dir):
    assert_same_rows(subs.run_full_refresh(spark, sf_dir), duck(sf_dir), subs.FULL_REFRESH_SQL)


def test_compare_relations_partitions_both_sides(spark, sf_dir):
    inc = subs.run_incremental(spark, sf_dir)
    rebuilt = subs.full_refresh(Sources(spark, sf_dir).raw_orders)
    parity = {r["relation_status"]: r["row_count"] for r in subs.run_compare_relations(spark, sf_dir).collect()}
    assert set(parity) == {"in_both", "only_in_a", "only_in_b"}
    assert parity["in_both"] + parity["only_in_a"] == inc.count()
    assert parity["in_both"] + parity["only_in_b"] == rebuilt.count()


def test_parity_counts(spark, sf_dir):
    p = subs.run_incremental_parity(spark, sf_dir)
    inc = subs.run_incremental(spark, sf_dir)
    assert p.agg(F.sum("incremental_rows")).first()[0] == inc.count()
    assert p.where("incremental_rows is null or rebuilt_rows is null").count() == 0


def test_replace_range(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    out = subs.run_replace_range(spark, small_dir)
    inc = subs.run_incremental(spark, small_dir)
    rebuilt = subs.full_refresh(raw)
    in_range = (F.col("order_date") >= "2026-03-01") & (F.col("order_date") < "2026-04-01")
    expected = inc.where(~in_range).unionByName(rebuilt.where(in_range))
    assert sorted(map(str, rows_of_spark(out))) == sorted(map(str, rows_of_spark(expected)))


def test_append_columns(spark, sf_dir):
    assert_same_rows(subs.run_append_columns(spark, sf_dir), duck(sf_dir), subs.APPEND_COLUMNS_SQL)


def test_clustered_write_round_trip(spark, sf_dir):
    table = subs.run_clustered_write(spark, sf_dir)
    assert_same_rows(table, duck(sf_dir), subs.FULL_REFRESH_SQL)
    plan = table.groupBy("customer_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_staging(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(subs.run_stg_orders(spark, source), duck(source), subs.STG_ORDERS_SQL)
    assert_same_rows(subs.run_stg_customers(spark, source), duck(source), subs.STG_CUSTOMERS_SQL)


def test_latest_version_merge(spark, sf_dir):
    assert_same_rows(
        subs.run_latest_version_merge(spark, sf_dir), duck(sf_dir), subs.LATEST_VERSION_MERGE_SQL
    )


def test_merge_rejects_conflicting_newest_rows(spark, odd_dir):
    """The odd tables hold loads where one id has two different newest rows;
    the target then holds the loads before the first of them."""
    raw = Sources(spark, odd_dir).raw_orders
    state = new_work_dir(spark, "test-rejected-load")
    for _ in range(2):  # the load is rejected again when it is repeated
        with pytest.raises(DuplicateBatchKey, match="the load of ") as error:
            subs.merge_latest_versions(spark, raw, state)
        rejected = str(error.value).split("the load of ")[1][:19]
        before = raw.where(F.col("loaded_at") < F.lit(rejected).cast("timestamp_ntz"))
        target = TableRuns(spark, state).read(subs.CURRENT_ORDERS)
        loop = {}
        for row in sorted((r.asDict() for r in subs.normalized_order_rows(before).collect()),
                          key=lambda r: (r["loaded_at"], r["updated_at"])):
            if row["id"] not in loop or row["updated_at"] >= loop[row["id"]]["updated_at"]:
                loop[row["id"]] = row
        assert loop and {r["id"]: r.asDict() for r in target.collect()} == loop


def test_merge_in_two_loads_equals_one(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    state = new_work_dir(spark, "test-merge")
    subs.merge_latest_versions(spark, raw.where(F.col("loaded_at") <= loads[100]), state)
    two = subs.merge_latest_versions(spark, raw, state)
    again = subs.merge_latest_versions(spark, raw, state)
    assert_same_rows(two, duck(small_dir), subs.LATEST_VERSION_MERGE_SQL)
    assert_same_rows(again, duck(small_dir), subs.LATEST_VERSION_MERGE_SQL)


def _totals(fact):
    return {r["customer_order_key"]: (r["total_orders"], r["total_revenue_usd"]) for r in fact.collect()}


def _assert_changes(spark, state, before, after):
    """The newest run stored exactly the rows whose totals differ, with both values."""
    stored = TableRuns(spark, state).read(subs.FACT_CHANGES).collect()
    assert len({r["customer_order_key"] for r in stored}) == len(stored)
    gone = (None, None)
    assert {r["customer_order_key"]: ((r["old_orders"], r["old_revenue"]), (r["new_orders"], r["new_revenue"]))
            for r in stored} == {
        key: (before.get(key, gone), after.get(key, gone)) for key in before.keys() | after.keys()
        if before.get(key) != after.get(key)}


def test_daily_run_changes_only_recent_rows(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    state = new_work_dir(spark, "test-recent")
    fact = subs.maintain_daily_fact(spark, raw.where(F.col("loaded_at") < loads[150]), state)
    before, older = _totals(fact), fact.where(F.date_add("order_date", 3) < fact.agg(F.max("order_date")).first()[0])
    old_rows = _totals(older)
    after = _totals(subs.maintain_daily_fact(spark, raw.where(F.col("loaded_at") <= loads[150]), state))
    assert old_rows and all(after[key] == totals for key, totals in old_rows.items())
    assert before != after
    _assert_changes(spark, state, before, after)


def test_replace_range_leaves_other_days_alone(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    state = new_work_dir(spark, "test-range")
    fact = subs.maintain_daily_fact(spark, raw, state)
    days = ("2026-03-01", "2026-04-01")
    outside = ~F.col("order_date").between(days[0], "2026-03-31")
    before, kept = _totals(fact), _totals(fact.where(outside))
    # a rebuild without some customers empties their days in the range
    rebuilt = subs.full_refresh(raw.where(F.col("customer") > "8"))
    replaced = subs.replace_days(spark, state, rebuilt, subs.REPLACE_RANGE_START, subs.REPLACE_RANGE_END)
    assert _totals(replaced.where(outside)) == kept
    assert _totals(replaced.where(~outside)) == _totals(rebuilt.where(~outside))
    _assert_changes(spark, state, before, _totals(replaced))


def test_tied_versions_are_ordered_by_every_column(spark):
    """Rows made up for the test: copies of one order that differ in columns the fact doesn't read."""
    at, schema = "2026-01-05 10:00:00", RAW_SCHEMAS["raw_orders"]
    rows = [
        ("o1", "c1", "s2", at, 5, 1, 100, "completed", "card", at, at),
        ("o1", "c1", "s1", at, 9, 1, 200, "pending", "card", at, at),
        ("o2", "c1", None, at, 5, 2, 300, "Completed", "card", at, at),
        ("o2", "c1", None, at, 5, None, 400, "pending", "card", at, at),
        ("o3", "c1", "s1", at, 5, 1, 500, "a", "z", at, at),
        ("o3", "c1", "s1", at, 5, 1, 500, "a", None, at, at),
    ]
    text = ", ".join(f"{c.split(' ')[0]} {'string' if c.endswith('ntz') else c.split(' ')[1]}" for c in schema.split(", "))
    raw = spark.createDataFrame(rows, text).selectExpr(
        *(f"cast({c.split(' ')[0]} as {c.split(' ')[1]}) as {c.split(' ')[0]}" for c in schema.split(", ")))
    chosen = {r["order_id"]: (r["order_status"], float(r["gross_amount_usd"])) for r in subs.stg_orders(raw).collect()}
    assert chosen == {"o1": ("pending", 2.0), "o2": ("pending", 4.0), "o3": ("a", 5.0)}
    (day,) = subs.maintain_daily_fact(spark, raw, new_work_dir(spark, "test-ties")).collect()
    assert (day["total_orders"], float(day["total_revenue_usd"])) == (3, 11.0)


def test_empty_log_then_loads(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    state = new_work_dir(spark, "test-empty")
    empty = subs.maintain_daily_fact(spark, raw.limit(0), state)
    assert empty is None or empty.count() == 0
    fact = subs.maintain_daily_fact(spark, raw, state)
    assert fact.count() == subs.run_incremental(spark, small_dir).count()
