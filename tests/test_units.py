"""Small hand-built cases: column functions, model unit cases, checks on
damaged rows, history and incremental edge cases, step retries."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martforge.functions.columns import (
    cents_to_dollars,
    full_name,
    month_start,
    normalize,
    safe_ratio,
    surrogate_key,
    to_day,
)
from martforge.operators import quality
from martforge.operators.contracts import Contract, ContractViolation, check_constraints, enforce
from martforge.operators.incremental import (
    apply_lookback,
    delete_insert,
    lookback_cutoff,
    merge_upsert,
    replace_range,
)
from martforge.operators.reconcile import compare_relations
from martforge.plans import shop, warehouse


def test_surrogate_keys_match_published_hashes(spark):
    rows = [("c_101", "2026-08-01"), ("c_101", "2026-08-02"), ("c_105", "2026-08-06"),
            ("c_106", "2026-08-06")]
    df = spark.createDataFrame(rows, "c string, d string").withColumn("d", F.to_date("d"))
    keys = [r[0] for r in df.select(surrogate_key("c", "d")).collect()]
    assert keys == [
        "e606b4263e45e16f4e50039b06a20e0b",
        "f001f40d5dd27cca34483ecaddedc514",
        "61311c71f7bd38510f47ca6a9cf7fbd8",
        "b8fae676a11a15496d4f9d709d91cc7d",
    ]


def test_surrogate_key_null_part(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    import hashlib

    assert df.select(surrogate_key("a", "b")).first()[0] == hashlib.md5(b"_null_-x").hexdigest()


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(12345, " Gb ", "  Ann ", " Lee", "2024-7"), (None, None, None, "Lee", "2025-13"),
         (-5, "us", "A", "B", "n/a")],
        "cents bigint, country string, first string, last string, cohort string",
    )
    out = df.select(
        cents_to_dollars("cents").alias("usd"), normalize("country", "upper").alias("cc"),
        full_name("first", "last").alias("name"), month_start("cohort").alias("month"),
    ).collect()
    assert out[0]["usd"] == Decimal("123.45") and out[2]["usd"] == Decimal("-0.05")
    assert out[1]["usd"] is None
    assert [r["cc"] for r in out] == ["GB", None, "US"]
    assert [r["name"] for r in out] == ["Ann Lee", None, "A B"]
    assert [r["month"] for r in out] == [dt.date(2024, 7, 1), None, None]


def test_safe_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (5, 80000), (1, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(safe_ratio("n", "d")).collect()] == [0.125, 0.6667, 0.0001, 0.0]


def test_refund_rate_is_rounded_once(spark):
    # 50 / 101 is 0.49504950...; rounding it to six places first would give 0.4951
    df = spark.createDataFrame([(50, 101), (0, 7), (7, 7)], "n bigint, d bigint")
    assert [r[0] for r in df.select(safe_ratio("n", "d")).collect()] == [0.495, 0.0, 1.0]


def test_month_text_must_end_after_the_month(spark):
    df = spark.createDataFrame([("2025-01\n",), (" 2025-01",), ("2025-0",), ("2025-12",)], "m string")
    assert [r[0] for r in df.select(month_start("m")).collect()] == [None, None, None, dt.date(2025, 12, 1)]


def test_store_opened_in_its_last_second_keeps_the_day(spark):
    stores = spark.createDataFrame(
        [("st-9", "Quay, north side", dt.datetime(2031, 12, 31, 23, 59, 59, 999999), None),
         ("st-4", "Mill", None, 0.125)],
        "id string, name string, opened_at timestamp_ntz, tax_rate double")
    rows = {r["location_id"]: r["opened_date"] for r in shop.stg_locations(stores).collect()}
    assert rows == {"st-9": dt.date(2031, 12, 31), "st-4": None}


def test_supplies_of_unknown_products_cost_no_item_anything(spark):
    # three supplies for one sku, one for a sku that no product has, and an item without a known product
    supplies = shop.stg_supplies(spark.createDataFrame(
        [("lid", "lid", 3, False, "JUICE"), ("lid", "lid", 4, False, "JUICE"), ("straw", "straw", None, True, "JUICE"),
         ("tray", "tray", 90, False, "GONE")],
        "id string, name string, cost int, perishable boolean, sku string"))
    products = shop.stg_products(spark.createDataFrame(
        [("JUICE", "juice ", "Beverage ", 0, None)],
        "sku string, name string, type string, price int, description string"))
    items = shop.stg_order_items(spark.createDataFrame(
        [("x", "o-1", "JUICE"), ("y", "o-1", "GONE"), ("z", "o-none", None)], "id string, order_id string, sku string"))
    orders = spark.createDataFrame([("o-1", dt.date(2026, 5, 17))], "order_id string, order_date date")
    rows = {r["order_item_id"]: r for r in shop.order_items(items, orders, products, supplies).collect()}
    assert rows["x"]["supply_cost"] == Decimal("0.07")
    assert rows["x"]["order_date"] == dt.date(2026, 5, 17) and rows["z"]["order_date"] is None
    assert rows["y"]["product_name"] is None and rows["z"]["supply_cost"] is None


def test_order_numbering_across_days_and_slices(spark):
    rows = [(f"{p}{i:03d}", "guest", dt.date(2026, 1, 1 + i % 3)) for p in "ab" for i in range(20)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date")
    got = {r["order_id"]: r["customer_order_number"] for r in shop.customer_order_sequence(orders).collect()}
    expected = {oid: n + 1 for n, (oid, _, _) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == expected


def test_order_numbering_of_busy_and_unknown_customers(spark, monkeypatch):
    monkeypatch.setattr(shop, "BUSY_CUSTOMER_ORDERS", 5)
    days = [None, *(dt.date(2026, 1, d) for d in (1, 2, 3))]
    rows = [(f"{i:03d}", customer, days[i % 4]) for i, customer in enumerate(["guest"] * 30 + [None] * 20 + ["ann"] * 5)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date")
    got = {r["order_id"]: r["customer_order_number"] for r in shop.customer_order_sequence(orders).collect()}
    expected = {}
    for customer in ("guest", None, "ann"):
        own = sorted((r for r in rows if r[1] == customer), key=lambda r: (r[2] or dt.date.min, r[0]))
        expected |= {r[0]: n for n, r in enumerate(own, 1)}
    assert got == expected


def test_orders_are_shuffled_once_to_number_them(spark):
    orders = spark.range(9).selectExpr("string(id) order_id", "'guest' customer_id", "date'2026-01-01' order_date", "id * 2 more")
    plan = shop.customer_order_sequence(orders)._jdf.queryExecution().executedPlan().toString()
    with_orders = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_before" in line]
    assert len(with_orders) == 1
    assert "SortMergeJoin" not in plan


def test_checks_on_damaged_rows(spark):
    # made-up rows with a NULL key, a repeated key and an unknown status
    df = spark.createDataFrame(
        [("a", "completed"), ("a", "Completed "), (None, "pending"), ("b", None)],
        "k string, status string",
    )
    assert quality.not_null(df, "k").count() == 1
    assert [tuple(r) for r in quality.unique(df, "k").collect()] == [("a", 2)]
    bad = {r[0] for r in quality.accepted_values(df, "status", ["completed", "pending"]).collect()}
    assert bad == {"Completed "}
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r[0] for r in quality.relationships(df, "k", parent, "k").collect()] == ["b"]
    results = {r["check_name"]: r["failures"] for r in quality.run_checks(df, [
        quality.Check("nn", "not_null", column="k"),
        quality.Check("u", "unique", column="k"),
        quality.Check("e", "expression", expression="status != 'pending'"),
    ]).collect()}
    assert results == {"nn": 1, "u": 1, "e": 1}


def test_freshness_limits(spark):
    now = dt.datetime(2026, 10, 1)
    def status(ts):
        df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
        return quality.freshness(df, "s", "t", now).first()["status"]
    assert status(now - dt.timedelta(hours=1)) == "pass"
    assert status(now - dt.timedelta(hours=13)) == "warn"
    assert status(now - dt.timedelta(hours=25)) == "error"
    assert status(now - dt.timedelta(hours=24)) == "warn"
    assert status(now - dt.timedelta(hours=24, milliseconds=500)) == "error"
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert quality.freshness(empty, "s", "t", now).first()["status"] == "error"


def test_contract_blocks_nulls_and_duplicate_keys(spark):
    c = Contract("t", (("k", "string"), ("v", "bigint")), not_null=("k", "v"), primary_key="k")
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, None)], "k string, v bigint")
    got = {r["constraint_name"]: r["failures"] for r in check_constraints(df, c).collect()}
    assert got == {"not_null_k": 1, "not_null_v": 1, "primary_key_k": 3}
    with pytest.raises(ContractViolation):
        enforce(df, c)
    enforce(spark.createDataFrame([("a", 1)], "k string, v bigint"), c)


def test_audit_failure_keeps_published_table(spark, tmp_path):
    target, staging = str(tmp_path / "t"), str(tmp_path / "s")
    good = spark.createDataFrame([(1,)], "v int")
    checks = [quality.Check("positive", "expression", expression="v > 0")]
    assert quality.audit_and_publish(good, checks, target, staging).first()["status"] == "pass"
    bad = spark.createDataFrame([(-1,)], "v int")
    assert quality.audit_and_publish(bad, checks, target, staging).first()["status"] == "fail"
    assert [r[0] for r in spark.read.parquet(target).collect()] == [1]


def test_audit_counts_rows_while_staging(spark, tmp_path):
    rows = [(1, "a"), (-1, "b"), (None, "b"), (-2, None), (3, None)]
    checks = [quality.Check("positive", "expression", expression="v > 0"), quality.Check("key", "unique", column="k"),
              quality.Check("present", "not_null", column="v")]
    frame = spark.createDataFrame(rows, "v int, k string")
    found = quality.audit_and_publish(frame, checks, str(tmp_path / "t"), str(tmp_path / "s")).collect()
    assert [tuple(r) for r in found] == [("positive", 2, "fail"), ("key", 1, "fail"), ("present", 1, "fail")]
    none = quality.audit_and_publish(frame.limit(0), checks, str(tmp_path / "t"), str(tmp_path / "s")).collect()
    assert [r["failures"] for r in none] == [0, 0, 0]


def test_comparing_by_day_finds_the_same_rows(spark):
    schema = "d date, a string, b string, v decimal(10,2)"
    days = [dt.date(2026, 1, n) for n in range(1, 7)]
    same = [(days[0], "x", None, 1), (days[0], "x", None, 1), (None, "n", None, None)]
    left = same + [(days[1], None, "x", 1), (days[2], "x", "y", 2), (days[2], "x", "y", 2), (days[3], "only", "a", 1)]
    right = same + [(days[1], "x", None, 1), (days[2], "x", "y", 2), (days[4], "only", "b", 1), (days[4], "c", "b", 1)]
    a, b = (spark.createDataFrame([(*r[:3], None if r[3] is None else Decimal(r[3])) for r in rows], schema)
            for rows in (left, right))
    for one, other in ((a, b), (a, a), (a, b.limit(0)), (a.limit(0), b.limit(0))):
        whole = {r[0]: r[1] for r in compare_relations(one, other).collect()}
        assert {r[0]: r[1] for r in compare_relations(one, other, by="d").collect()} == whole
    assert {r[0]: r[1] for r in compare_relations(a, b, by="d").collect()} == {
        "in_both": 4, "only_in_a": 3, "only_in_b": 3}


def test_backfilled_column_is_required_in_the_files(spark, small_dir):
    filled = shop.run_paid_flag_backfill(spark, small_dir)
    for file in filled.inputFiles():
        fields = pq.read_schema(file.removeprefix("file://"))
        assert not fields.field("is_paid").nullable and fields.field("order_total_cents").nullable


def test_lookback_and_delete_insert(spark):
    fact = spark.createDataFrame(
        [("k1", dt.date(2026, 8, 1), 1), ("k2", dt.date(2026, 8, 5), 2)], "k string, d date, v int"
    )
    assert lookback_cutoff(fact, "d", 3) == dt.date(2026, 8, 2)
    assert lookback_cutoff(None, "d", 3) is None
    assert lookback_cutoff(fact.limit(0), "d", 3) == dt.date(1970, 1, 1)
    batch = spark.createDataFrame(
        [("k2", dt.date(2026, 8, 5), 20, 1), ("k3", dt.date(2026, 8, 6), 30, 0),
         ("k0", dt.date(2026, 7, 30), 99, 0)],
        "k string, d date, v int, extra int",
    )
    batch = apply_lookback(batch, "d", lookback_cutoff(fact, "d", 3))
    out = {r["k"]: (r["v"], r["extra"]) for r in delete_insert(fact, batch, "k").collect()}
    assert out == {"k1": (1, None), "k2": (20, 1), "k3": (30, 0)}


def test_merge_prefers_newer_or_equal_batch_rows(spark):
    t = dt.datetime
    target = spark.createDataFrame(
        [("a", "old", t(2026, 1, 2), t(2026, 1, 3)), ("b", "keep", t(2026, 1, 5), t(2026, 1, 6))],
        "id string, v string, updated_at timestamp_ntz, loaded_at timestamp_ntz",
    )
    batch = spark.createDataFrame(
        [("a", "new", t(2026, 1, 2), t(2026, 1, 7)), ("b", "stale", t(2026, 1, 1), t(2026, 1, 7)),
         ("c", "ins", t(2026, 1, 1), t(2026, 1, 7))],
        "id string, v string, updated_at timestamp_ntz, loaded_at timestamp_ntz",
    )
    out = {r["id"]: r["v"] for r in merge_upsert(target, batch, "id", "updated_at", "loaded_at").collect()}
    assert out == {"a": "new", "b": "keep", "c": "ins"}


def test_step_retries_then_succeeds():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return None

    result = warehouse.run_step("flaky", flaky, retries=2, backoff_seconds=0)
    assert (result.status, result.attempts) == ("success", 3)
    failed = warehouse.run_step("broken", lambda: 1 / 0, retries=1, backoff_seconds=0)
    assert (failed.status, failed.attempts) == ("failed", 2)

    def bad_data():
        raise quality.ChecksFailed("negative revenue")

    stopped = warehouse.run_step("checks", bad_data, retries=3, backoff_seconds=0)
    assert (stopped.status, stopped.attempts) == ("failed", 1)


def test_to_day_never_rounds(spark):
    df = spark.createDataFrame([(dt.datetime(2081, 3, 14, 23, 59, 59, 999950),)], "t timestamp_ntz")
    assert df.select(to_day("t")).first()[0] == dt.date(2081, 3, 14)


def test_freshness_age_does_not_depend_on_session_zone(spark):
    now = dt.datetime(2026, 10, 1)
    df = spark.createDataFrame([(now - dt.timedelta(hours=1),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert quality.freshness(df, "s", "t", now).first()["age_seconds"] == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_replace_range_swaps_only_days_inside(spark):
    d = dt.date
    target = spark.createDataFrame(
        [("a", d(2026, 2, 28), 1), ("b", d(2026, 3, 5), 2), ("c", d(2026, 3, 9), 3), ("d", d(2026, 4, 1), 4)],
        "k string, day date, v int",
    )
    rebuilt = spark.createDataFrame(
        [("b", d(2026, 3, 5), 20), ("e", d(2026, 3, 20), 5), ("z", d(2026, 5, 1), 9)],
        "k string, day date, v int",
    )
    out = {r["k"]: r["v"] for r in replace_range(target, rebuilt, "day", d(2026, 3, 1), d(2026, 4, 1)).collect()}
    assert out == {"a": 1, "b": 20, "e": 5, "d": 4}


def test_build_registers_staging_views(spark, small_dir):
    from martforge.plans import sales
    from martforge.session import new_work_dir

    sales.full_build(spark, small_dir, new_work_dir(spark, "test-views"))
    assert spark.table("sales_stg_customers").count() == spark.read.parquet(
        f"{small_dir}/raw_customers.parquet").count()
