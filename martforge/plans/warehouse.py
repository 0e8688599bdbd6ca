"""The scheduled daily warehouse run: every domain build in dependency order,
each step followed by its checks and retried on failure.

This is the data work of a daily schedule, not a scheduler: independent
steps run side by side in this process (Spark runs jobs submitted from
several threads concurrently), each step is a set of Spark jobs, and the run
returns one status row per step.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.contracts import ContractViolation
from martforge.operators.quality import ChecksFailed
from martforge.plans import checks, finance, marketing, sales, shop, subs
from martforge.session import new_work_dir
from martforge.sources.sinks import publish_table
from martforge.sources.tables import Sources


@dataclass
class StepResult:
    step: str
    status: str
    attempts: int
    failed_checks: int
    seconds: float
    error: str | None


def _failures(results: DataFrame | None) -> int:
    if results is None:
        return 0
    return results.where(F.col("status") != "pass").count()


def run_step(name: str, work: Callable[[], DataFrame | None], retries: int,
             backoff_seconds: float) -> StepResult:
    """Run one step, retrying up to ``retries`` times after a failure.

    A failed data check or contract is a property of the data, not a
    transient fault, so it fails the step at once without retrying.
    """
    start = time.monotonic()
    last_error = None
    for attempt in range(1, retries + 2):
        try:
            results = work()
            return StepResult(name, "success", attempt, _failures(results),
                              round(time.monotonic() - start, 3), None)
        except (ChecksFailed, ContractViolation, subs.LateRows) as exc:
            return StepResult(name, "failed", attempt, 0, round(time.monotonic() - start, 3),
                              f"{type(exc).__name__}: {exc}")
        except Exception as exc:
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                time.sleep(backoff_seconds * attempt)
    return StepResult(name, "failed", retries + 1, 0, round(time.monotonic() - start, 3), last_error)


def scheduled_build(
    spark: SparkSession, source_dir: str, target_dir: str,
    retries: int = 2, backoff_seconds: float = 1.0, max_parallel: int = 4,
) -> DataFrame:
    """Run the whole warehouse below ``target_dir`` and return the run log.

    Steps follow the model dependencies: source freshness, shop, sales,
    finance, the maintained subscription fact and the customer history are
    independent and run side by side (up to ``max_parallel`` at a time, each
    submitting its own Spark jobs); marketing and the reconciliation with the
    legacy system read the revenue that finance published, so they start only
    after finance succeeded and are skipped if it failed. Each step runs its checks and is retried on failure.
    """
    out: dict[str, DataFrame] = {}

    def freshness():
        return publish_table(checks.run_source_freshness(spark, source_dir),
                             f"{target_dir}/source_freshness")

    def shop_build():
        return shop.full_build(spark, source_dir, f"{target_dir}/shop")["checks"]

    def sales_build():
        return sales.full_build(spark, source_dir, f"{target_dir}/sales")["checks"]

    def finance_build():
        out["finance"] = finance.contracted_build(spark, source_dir, f"{target_dir}/finance")
        return None

    def marketing_build():
        return marketing.segment_build(
            spark, source_dir, f"{target_dir}/marketing", published=out["finance"]["revenue"]
        )["checks"]

    def legacy_reconciliation():
        return publish_table(finance.reconcile_summary(finance.legacy_reconciliation_rows(
            Sources(spark, source_dir).legacy_revenue_summary, out["finance"]["daily"]
        )), f"{target_dir}/legacy_reconciliation").withColumn("status", F.lit("pass"))

    def subs_fact():
        subs.maintain_daily_fact(spark, Sources(spark, source_dir).raw_orders,
                                 f"{target_dir}/subs")
        return None

    def subs_history():
        subs.maintain_snapshot(spark, Sources(spark, source_dir).raw_subscription_extracts,
                               f"{target_dir}/snapshots")
        return None

    independent = [
        ("source_freshness", freshness), ("shop", shop_build), ("sales", sales_build),
        ("finance", finance_build), ("subs_daily_fact", subs_fact),
        ("subs_customer_snapshot", subs_history),
    ]
    results: dict[str, StepResult] = {}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(run_step, name, work, retries, backoff_seconds)
                   for name, work in independent}
        results["finance"] = futures["finance"].result()
        for name, work in (("marketing", marketing_build), ("legacy_reconciliation", legacy_reconciliation)):
            if results["finance"].status == "success":
                futures[name] = pool.submit(run_step, name, work, retries, backoff_seconds)
            else:
                results[name] = StepResult(name, "skipped", 0, 0, 0.0, "upstream step finance failed")
        for name, future in futures.items():
            results[name] = future.result()
    order = [n for n, _ in independent[:4]] + ["marketing", "legacy_reconciliation"] + [n for n, _ in independent[4:]]
    rows = [(r.step, r.status, r.attempts, r.failed_checks, r.seconds, r.error)
            for r in (results[n] for n in order)]
    return spark.createDataFrame(
        rows,
        "step string, status string, attempts int, failed_checks bigint, seconds double, error string",
    )


def run_scheduled_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return scheduled_build(spark, source_dir, new_work_dir(spark, "warehouse"))
