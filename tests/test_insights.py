"""Explaining reports against equivalent SQL, and status changes against a loop."""

import random
from collections import Counter

import pytest

from martforge.plans import insights, sales, subs
from martforge.sources.tables import Sources
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (insights.run_tier_history, insights.TIER_HISTORY_SQL),
    (insights.run_products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (insights.run_settlement_delay, insights.SETTLEMENT_DELAY_SQL),
    (insights.run_supply_price_changes, insights.SUPPLY_PRICE_CHANGES_SQL),
    (insights.run_discrepancy_causes, insights.DISCREPANCY_CAUSES_SQL),
])
def test_insights_match_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), duck(source), sql)


def test_latest_tier_is_the_dimension_s(spark, small_dir):
    latest = {}
    for row in sorted(insights.run_tier_history(spark, small_dir).collect(), key=lambda r: r["tier_since"]):
        latest[row["customer_id"]] = row["customer_tier"]
    assert all(latest.get(r["customer_id"], "Prospect") == r["customer_tier"]
               for r in sales.dimension(spark, small_dir).collect())


def test_status_changes_match_a_loop(spark, small_dir):
    history = subs.run_snapshot(spark, small_dir).collect()
    moments = sorted({r["loaded_at"] for r in Sources(spark, small_dir).raw_subscription_extracts.collect()})
    status = {(v["customer_id"], m): v["subscription_status"] for v in history for m in moments
              if v["valid_from"] <= m and (v["valid_to"] is None or m < v["valid_to"])}
    expected = Counter()
    for start, end in zip(moments, moments[1:]):
        for customer in {v["customer_id"] for v in history}:
            pair = status.get((customer, start)), status.get((customer, end))
            if pair != (None, None):
                expected[(start, end, *pair)] += 1
    found = insights.run_status_changes(spark, small_dir).collect()
    assert {tuple(r)[:4]: r["customers"] for r in found} == expected and len(found) == len(expected)


def test_exact_percentiles(spark):
    draw = random.Random(3)
    values = {"a": [draw.randrange(1000) for _ in range(201)], "b": [5], "c": [7] * 30 + [900], "d": [3, 4]}
    frame = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    found = insights.exact_percentiles(frame, "k", "v", 50, {"half": 50, "most": 90, "all": 100}).collect()

    def least(vs, percent):
        return next(v for v in sorted(vs) if 100 * sum(w <= v for w in vs) >= percent * len(vs))

    assert {r["k"]: (r["half"], r["most"], r["all"]) for r in found} == {
        k: tuple(least(vs, p) for p in (50, 90, 100)) for k, vs in values.items()}
