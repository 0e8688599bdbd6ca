"""The checks that the stored models declare, one status row each."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.quality import Check, run_checks
from martforge.plans import shop, subs
from martforge.session import new_work_dir

SHOP_KEYS = {
    "stg_customers": "customer_id", "stg_locations": "location_id", "stg_order_items": "order_item_id",
    "stg_orders": "order_id", "stg_products": "product_id", "stg_supplies": "supply_uuid",
    "customers": "customer_id", "order_items": "order_item_id", "orders": "order_id",
}
SHOP_RELATIONSHIPS = (
    ("stg_order_items", "order_id", "stg_orders"), ("order_items", "order_id", "orders"),
    ("orders", "customer_id", "stg_customers"),
)
SHOP_IDENTITIES = (
    ("stg_orders", "order_total - tax_paid = subtotal"), ("orders", "order_items_subtotal = subtotal"),
    ("orders", "order_total = subtotal + tax_paid"),
    ("customers", "lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend"),
)


def _named(kind: str, target: str, **details) -> Check:
    return Check(f"{kind}|{target}", kind, **details)


def shop_model_checks(models: dict[str, DataFrame], known: Mapping[str, int] | None = None) -> DataFrame:
    """``model, check_name, target, failures, status`` for every declared check of the shop.

    ``known`` has the failures of checks that have run on the same tables, by
    ``<check_name>_<model>_<target>``; they are reported without a second run.
    """
    known = known or {}
    declared: dict[str, list[Check]] = {}
    for model, key in SHOP_KEYS.items():
        declared[model] = [_named("not_null", key, column=key), _named("unique", key, column=key)]
    declared["stg_order_items"].append(_named("not_null", "order_id", column="order_id"))
    for model, column, parent in SHOP_RELATIONSHIPS:
        declared[model].append(_named("relationships", column, column=column, parent=models[parent], parent_field=column))
    declared["customers"].append(
        _named("accepted_values", "customer_type", column="customer_type", values=("new", "returning")))
    for model, expression in SHOP_IDENTITIES:
        declared[model].append(_named("expression", expression, expression=expression))
    results, reported = [], []
    for model, checks in declared.items():
        names = {check.name: f"{check.kind}_{model}_{check.name.split('|')[1]}" for check in checks}
        reported += [(check, known[name], "fail" if known[name] else "pass", model)
                     for check, name in names.items() if name in known]
        if pending := [check for check in checks if names[check.name] not in known]:
            results.append(run_checks(models[model], pending).withColumn("model", F.lit(model)))
    if reported:
        results.append(results[0].sparkSession.createDataFrame(
            reported, "check_name string, failures long, status string, model string"))
    return reduce(DataFrame.unionByName, results).select(
        "model", F.split_part("check_name", F.lit("|"), F.lit(1)).alias("check_name"),
        F.split_part("check_name", F.lit("|"), F.lit(2)).alias("target"), "failures", "status")


def subs_model_checks(fact: DataFrame, history: DataFrame) -> DataFrame:
    """``model, check_name, failures, status`` of the daily fact and the customer history."""
    key = "customer_order_key"
    fact_checks = run_checks(fact, [
        Check(f"unique_{key}", "unique", column=key),
        *(Check(f"not_null_{column}", "not_null", column=column) for column in (key, "customer_id", "order_date"))])
    # versions in order of their start overlap if one starts before all earlier ones have ended
    forever = F.lit("9999-12-31").cast("timestamp_ntz")
    before = Window.partitionBy("customer_id").orderBy("valid_from", "until").rowsBetween(Window.unboundedPreceding, -1)
    in_force = history.withColumn("until", F.coalesce("valid_to", forever)).where("valid_from < until")
    overlapping = in_force.where("customer_id is not null").withColumn("ended", F.max("until").over(before)).where(
        "valid_from < ended").agg(F.count_distinct("customer_id").alias("failures"))
    open_versions = history.where("valid_to is null and customer_id is not null").groupBy("customer_id").count().where(
        "count > 1").agg(F.count("*").alias("failures"))
    history_checks = run_checks(history, [Check("not_null_customer_id", "not_null", column="customer_id")])
    for name, failures in (("one_open_version", open_versions), ("no_overlap", overlapping)):
        history_checks = history_checks.union(failures.select(
            F.lit(name), "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail")))
    columns = ["check_name", "failures", "status"]
    return fact_checks.select(F.lit("fact").alias("model"), *columns).union(
        history_checks.select(F.lit("history"), *columns))


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def run_shop_model_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the shop and check its staging models and marts."""
    built = shop.full_build(spark, source_dir, new_work_dir(spark, "shop-checks"))
    known = {row["check_name"]: row["failures"] for row in built["checks"].collect()}
    del known["relationships_order_items_order_id"]  # the build looks for the orders in stg_orders
    return shop_model_checks({
        "stg_customers": shop.run_stg_customers(spark, source_dir),
        "stg_locations": shop.run_stg_locations(spark, source_dir),
        "stg_order_items": shop.run_stg_order_items(spark, source_dir),
        "stg_products": shop.run_stg_products(spark, source_dir),
        "stg_supplies": shop.run_stg_supplies(spark, source_dir),
        **{name: built[name] for name in ("stg_orders", "customers", "order_items", "orders")},
    }, known)


def run_subs_model_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the fact and the history from all loads, then check both."""
    return subs_model_checks(subs.run_incremental(spark, source_dir), subs.run_snapshot(spark, source_dir))
