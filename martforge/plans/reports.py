"""Reports across the domains: store profit, customer cohorts, revenue by
currency and by subscription status, and what restated revenue consists of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import cents_to_dollars, flag, normalize, ntz, to_day
from martforge.operators.versions import current_orders, current_transactions, current_versions_sql
from martforge.plans import shop, subs
from martforge.sources.tables import RAW_SCHEMAS, Sources

RESTATED_SINCE = dt.datetime(2026, 4, 1, 2)
MONEY = "decimal(26,2)"


def _total(amount: Column) -> Column:
    """Exact sum; NULL adds nothing and a sum over nothing is 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def _month(moment: Column | str) -> Column:
    return F.trunc(to_day(moment), "month")


def location_monthly_profit(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, pre-tax revenue, supply cost and gross profit per store and month."""
    per_month = orders.groupBy("location_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("order_count"), _total(F.col("subtotal")).alias("revenue"),
        _total(F.col("order_cost")).alias("supply_cost"))
    return per_month.join(locations.select("location_id", "location_name"), "location_id", "left").select(
        "location_id", "order_month", "location_name", "order_count", "revenue", "supply_cost",
        (F.col("revenue") - F.col("supply_cost")).cast(MONEY).alias("gross_profit"))


def customer_cohorts(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many ordered in each month since.

    A customer's months are few however many orders they placed, so everything
    after the first aggregate is small per customer.
    """
    months = (
        current_orders(raw_orders).select(F.col("customer").alias("id"), _month("ordered_at").alias("order_month"))
        .distinct().join(raw_customers.select("id").distinct(), "id", "left_semi")
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("id")))
    )
    per_month = months.groupBy("cohort_month", "order_month").agg(F.count("*").alias("ordering_customers"))
    sizes = per_month.where("order_month = cohort_month").select(
        "cohort_month", F.col("ordering_customers").alias("cohort_customers"))
    return per_month.join(sizes, "cohort_month").select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_customers", "ordering_customers")


def revenue_by_currency(raw_transactions: DataFrame) -> DataFrame:
    """Daily revenue in each currency; amounts are never converted or mixed."""
    refund = flag(normalize("status") == "refunded")
    amount = F.col("amount")
    return (
        current_transactions(raw_transactions)
        .select("transaction_date", normalize("currency", "upper").alias("currency"),
                cents_to_dollars("amount_cents").alias("amount"), refund.alias("refund"))
        .groupBy("transaction_date", "currency").agg(
            F.count("*").alias("transaction_count"), F.count_if("refund").alias("refund_count"),
            _total(F.when(~F.col("refund"), amount)).alias("gross_revenue"),
            _total(F.when(F.col("refund"), amount)).alias("refund_amount"), _total(amount).alias("net_revenue"))
    )


def revenue_by_subscription_status(raw_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly orders and revenue by the status a customer had when ordering.

    A customer's versions are gathered into one list of a few entries, so a
    customer with very many orders is joined to one row and never multiplied.
    """
    versions = history.where("customer_id is not null").groupBy("customer_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "subscription_status")).alias("versions"))
    orders = current_orders(raw_orders).select(
        F.col("customer").alias("customer_id"), "ordered_at", cents_to_dollars("order_total").alias("amount"))
    in_force = F.filter("versions", lambda v: (v.valid_from <= F.col("ordered_at")) & (
        v.valid_to.isNull() | (F.col("ordered_at") < v.valid_to)))
    return (
        orders.join(versions, "customer_id", "left")
        .select(_month("ordered_at").alias("order_month"), "customer_id", "amount",
                F.get(in_force, F.lit(0)).subscription_status.alias("subscription_status"))
        .groupBy("order_month", "subscription_status").agg(
            F.count("*").alias("order_count"), F.count_distinct("customer_id").alias("customer_count"),
            _total(F.col("amount")).alias("revenue_usd"))
    )


def revenue_restatement(raw_orders: DataFrame, as_of: dt.datetime = RESTATED_SINCE) -> DataFrame:
    """Daily completed revenue as known at ``as_of`` and now, and what changed it.

    Late revenue comes from orders unknown at that moment; the rest of the
    change comes from orders whose status, amount or day was revised.
    """
    def completed(orders: DataFrame) -> DataFrame:
        amount = F.when(normalize("status") == "completed", cents_to_dollars("order_total"))
        return orders.select("id", to_day("ordered_at").alias("order_date"), amount.alias("amount"))

    known = completed(current_orders(raw_orders.where(F.col("loaded_at") <= ntz(as_of))))
    now = completed(current_orders(raw_orders)).join(
        known.select("id", F.lit(True).alias("known")), "id", "left")
    nothing = F.lit(None).cast("decimal(16,2)")
    parts = known.select("order_date", F.col("amount").alias("before"), nothing.alias("after"), nothing.alias("late"))
    parts = parts.union(now.select(
        "order_date", nothing, "amount", F.when(F.col("known").isNull(), F.col("amount"))))
    return (
        parts.where(F.col("order_date") < F.lit(as_of.date())).groupBy("order_date")
        .agg(_total(F.col("before")).alias("known_revenue_usd"), _total(F.col("after")).alias("current_revenue_usd"),
             _total(F.col("late")).alias("late_revenue_usd"))
        .withColumn("revised_revenue_usd", (
            F.col("current_revenue_usd") - F.col("known_revenue_usd") - F.col("late_revenue_usd")).cast(MONEY))
    )


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def run_location_monthly_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_monthly_profit(shop.run_orders(spark, source_dir), shop.run_stg_locations(spark, source_dir))


def run_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    source = Sources(spark, source_dir)
    return customer_cohorts(source.raw_customers, source.raw_orders)


def run_revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_currency(Sources(spark, source_dir).raw_transactions)


def run_revenue_by_subscription_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_subscription_status(
        Sources(spark, source_dir).raw_orders, subs.run_snapshot(spark, source_dir))


def run_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_restatement(Sources(spark, source_dir).raw_orders)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

_ORDER_COLUMNS = [c.split(" ")[0] for c in RAW_SCHEMAS["raw_orders"].split(", ")]
_NOW_SQL = current_versions_sql("raw_orders", "id", ["updated_at", "loaded_at"], _ORDER_COLUMNS)
_THEN_SQL = current_versions_sql(
    "(select * from raw_orders where loaded_at <= timestamp '2026-04-01 02:00:00')", "id",
    ["updated_at", "loaded_at"], _ORDER_COLUMNS)

LOCATION_MONTHLY_PROFIT_SQL = f"""
with o as ({shop.ORDERS_MART_SQL})
select o.location_id, cast(date_trunc('month', o.order_date) as date) as order_month, min(s.name) as location_name,
       count(*) as order_count, cast(coalesce(sum(o.subtotal), 0) as decimal(26,2)) as revenue,
       cast(coalesce(sum(o.order_cost), 0) as decimal(26,2)) as supply_cost,
       cast(coalesce(sum(o.subtotal), 0) - coalesce(sum(o.order_cost), 0) as decimal(26,2)) as gross_profit
from o left join raw_stores s on s.id = o.location_id group by 1, 2
"""

CUSTOMER_COHORTS_SQL = f"""
with o as (select distinct customer, cast(date_trunc('month', ordered_at) as date) as m from ({_NOW_SQL})
           where customer in (select id from raw_customers)),
     f as (select customer, min(m) as c from o group by 1)
select f.c as cohort_month, o.m as order_month, cast(datediff('month', f.c, o.m) as int) as months_since_first,
       (select count(*) from f g where g.c = f.c) as cohort_customers, count(*) as ordering_customers
from o join f using (customer) group by 1, 2
"""

REVENUE_BY_CURRENCY_SQL = f"""
with t as (select transaction_date, upper(trim(currency)) as currency, cast(amount_cents as decimal(18,0)) * 0.01 as a,
                  coalesce(lower(trim(status)) = 'refunded', false) as r
           from ({current_versions_sql("raw_transactions", "transaction_id", ["updated_at"],
                                       [c.split(" ")[0] for c in RAW_SCHEMAS["raw_transactions"].split(", ")])}))
select transaction_date, currency, count(*) as transaction_count, count(*) filter (r) as refund_count,
       cast(coalesce(sum(a) filter (not r), 0) as decimal(26,2)) as gross_revenue,
       cast(coalesce(sum(a) filter (r), 0) as decimal(26,2)) as refund_amount,
       cast(coalesce(sum(a), 0) as decimal(26,2)) as net_revenue
from t group by 1, 2
"""

REVENUE_RESTATEMENT_SQL = f"""
with k as (select id, cast(ordered_at as date) as d,
                  case when lower(trim(status)) = 'completed' then order_total end as a from ({_THEN_SQL})),
     c as (select id, cast(ordered_at as date) as d,
                  case when lower(trim(status)) = 'completed' then order_total end as a from ({_NOW_SQL})),
     p as (select d, a as b, null as n, null as l from k union all
           select d, null, a, case when id not in (select id from k) then a end from c)
select d as order_date, cast(coalesce(sum(b), 0) * 0.01 as decimal(26,2)) as known_revenue_usd,
       cast(coalesce(sum(n), 0) * 0.01 as decimal(26,2)) as current_revenue_usd,
       cast(coalesce(sum(l), 0) * 0.01 as decimal(26,2)) as late_revenue_usd,
       cast((coalesce(sum(n), 0) - coalesce(sum(b), 0) - coalesce(sum(l), 0)) * 0.01 as decimal(26,2))
           as revised_revenue_usd
from p where d < date '2026-04-01' group by 1
"""
