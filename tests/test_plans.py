"""Physical plans stay in the JVM and read only the columns they need."""

import pytest

from martforge.operators.incremental import replay_loads
from martforge.plans import checks, finance, marketing, sales, shop, subs
from martforge.sources.tables import Sources

PURE_JOBS = [
    shop.run_orders, shop.run_order_items, shop.run_stg_supplies,
    sales.run_daily, sales.run_daily_approx_customers, sales.dimension,
    finance.run_daily_revenue, finance.run_reconcile_detail, finance.run_legacy_reconciliation,
    marketing.run_segment_report, checks.run_items_without_order, checks.run_source_freshness,
    subs.run_stg_orders,
]
PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__qualname__ for j in PURE_JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_replay_plan_has_no_python(spark, small_dir):
    versions = subs.order_versions(Sources(spark, small_dir).raw_orders)
    loads = [r["loaded_at"] for r in versions.select("loaded_at").distinct().collect()]
    replay = replay_loads(versions, None, loads)
    plan = _plan(replay.replaced)
    replay.release()
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_replay_shuffles_versions_once_by_customer_day(spark, small_dir):
    versions = subs.order_versions(Sources(spark, small_dir).raw_orders)
    loads = [r["loaded_at"] for r in versions.select("loaded_at").distinct().collect()]
    replay = replay_loads(versions, None, loads)
    exchanges = [line for line in _plan(replay.replaced).splitlines() if "Exchange hashpartitioning" in line]
    replay.release()
    assert len([line for line in exchanges if "customer_id" in line]) == 1, exchanges


def test_daily_sales_reads_only_needed_columns(spark, small_dir):
    plan = _plan(sales.run_daily(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan[scan.index("ReadSchema"):]
    for unused in ("store_id", "subtotal", "tax_paid"):
        assert unused not in schema, schema
