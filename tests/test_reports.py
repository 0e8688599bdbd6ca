"""Reports against equivalent SQL, and revenue by status against a loop."""

from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from martforge.operators.versions import current_orders
from martforge.plans import model_checks, reports, subs
from martforge.session import new_work_dir
from martforge.sources.tables import Sources
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (reports.run_location_monthly_profit, reports.LOCATION_MONTHLY_PROFIT_SQL),
    (reports.run_customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (reports.run_revenue_by_currency, reports.REVENUE_BY_CURRENCY_SQL),
    (reports.run_revenue_restatement, reports.REVENUE_RESTATEMENT_SQL),
])
def test_reports_match_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), duck(source), sql)


def test_revenue_by_status_matches_loop(spark, small_dir):
    versions = defaultdict(list)
    for v in subs.run_snapshot(spark, small_dir).collect():
        versions[v.customer_id].append(v)
    counts = defaultdict(int)
    for o in current_orders(Sources(spark, small_dir).raw_orders).collect():
        found = [v.subscription_status for v in versions.get(o.customer, [])
                 if v.valid_from <= o.ordered_at and (v.valid_to is None or o.ordered_at < v.valid_to)]
        assert len(found) < 2
        counts[o.ordered_at.date().replace(day=1), found[0] if found else None] += 1
    rows = reports.run_revenue_by_subscription_status(spark, small_dir).collect()
    assert {(r.order_month, r.subscription_status): r.order_count for r in rows} == counts


def test_customer_totals_equal_the_sums_of_the_fact_after_every_run(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    state = new_work_dir(spark, "test-totals")
    for through in (loads[150], loads[-2], loads[-1], loads[-1]):
        totals = subs.maintain_customer_totals(spark, raw.where(F.col("loaded_at") <= through), state)
        sums = subs.read_fact(spark, f"{state}/fact").groupBy("customer_id").agg(
            F.sum("total_orders"), F.sum("total_revenue_usd").cast("decimal(38,6)"))
        assert sorted(map(str, map(tuple, totals.collect()))) == sorted(map(str, map(tuple, sums.collect())))


def test_shop_checks_cover_every_model(spark, odd_dir):
    rows = model_checks.run_shop_model_checks(spark, odd_dir).collect()
    assert len({(r.model, r.check_name, r.target) for r in rows}) == len(rows) == 27
    assert all((r.status == "pass") == (r.failures == 0) for r in rows)


def test_subs_checks_on_damaged_tables(spark):
    # made-up rows: a repeated key, a row without customer, and versions that overlap
    fact = spark.createDataFrame(
        [("k", "a", "2026-01-01"), ("k", None, "2026-01-01"), ("l", "b", None)],
        "customer_order_key string, customer_id string, order_date string")
    history = spark.createDataFrame(
        [("a", "2026-01-01", "2026-03-01"), ("a", "2026-02-01", None), ("b", "2026-01-01", "2026-02-01"),
         ("b", "2026-02-01", None), ("c", "2026-01-01", None), ("c", "2026-01-05", None)],
        "customer_id string, f string, t string").selectExpr(
            "customer_id", "cast(f as timestamp_ntz) as valid_from", "cast(t as timestamp_ntz) as valid_to")
    found = {(r.model, r.check_name): r.failures for r in model_checks.subs_model_checks(fact, history).collect()}
    assert found == {
        ("fact", "unique_customer_order_key"): 1, ("fact", "not_null_customer_order_key"): 0,
        ("fact", "not_null_customer_id"): 1, ("fact", "not_null_order_date"): 1,
        ("history", "not_null_customer_id"): 0, ("history", "one_open_version"): 1, ("history", "no_overlap"): 2}
    assert model_checks.subs_model_checks(fact.limit(0), history.limit(0)).count() == 7
