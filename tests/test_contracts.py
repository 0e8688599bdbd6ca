"""Revenue contracts block every write when the model's own output breaks them."""

import pytest
from pyspark.sql import functions as F

from martforge.operators.contracts import ContractViolation
from martforge.plans import finance, warehouse
from martforge.session import new_work_dir
from martforge.sources.sinks import path_exists


@pytest.mark.parametrize("damage", [
    lambda df: df.withColumn("transaction_count", F.col("transaction_count").cast("string")),
    lambda df: df.withColumn("note", F.lit("x")),
    lambda df: df.withColumn("customer_id", F.when(F.col("refund_count") == 0, F.col("customer_id"))),
    lambda df: df.union(df.limit(1)),
])
def test_damaged_revenue_is_never_written(spark, small_dir, damage):
    target = f"{new_work_dir(spark, 'test-contracts')}/finance"
    with pytest.raises(ContractViolation):
        finance.publish_contracted(damage(finance.run_daily_revenue(spark, small_dir)), target)
    assert not path_exists(spark, target)


def test_scheduled_build_reports_each_step(spark, small_dir, monkeypatch):
    good = {r["step"]: r for r in warehouse.run_scheduled_build(spark, small_dir).collect()}
    assert set(good) == {"source_freshness", "shop", "sales", "finance", "marketing", "legacy_reconciliation",
                         "subs_daily_fact", "subs_customer_snapshot"}
    assert {r["status"] for r in good.values()} == {"success"}, good
    monkeypatch.setattr(finance, "revenue", lambda daily: daily)  # sums stay decimals, which the contract forbids
    bad = {r["step"]: r for r in warehouse.run_scheduled_build(spark, small_dir).collect()}
    assert bad["finance"]["status"] == "failed" and "net_revenue_usd" in bad["finance"]["error"]
    assert bad["finance"]["attempts"] == 1
    assert bad["marketing"]["status"] == bad["legacy_reconciliation"]["status"] == "skipped"
    assert bad["shop"]["status"] == "success"
