"""Sales domain: tiered customer dimension and daily sales.

Staged orders are the current version of each raw order with status and
payment method trimmed and lower-cased. Completed orders roll up to a
per-customer summary, which the customer dimension turns into a loyalty
tier; all orders roll up to a daily sales fact. ``run_full_build`` loads,
builds, checks and stores both tables and returns the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import bucket, cents_to_dollars, full_name, normalize, to_day
from martforge.operators.quality import (
    Check,
    ChecksFailed,
    audit_and_publish,
    failed_checks,
    run_checks,
)
from martforge.operators.versions import current_orders, current_versions_sql
from martforge.session import new_work_dir
from martforge.sources.sinks import publish_table, publish_view
from martforge.sources.tables import Sources

ORDER_STATUSES = ("completed", "returned", "pending", "cancelled")
CUSTOMER_TIERS = ("Gold", "Silver", "Bronze", "Prospect")

# Raw order columns the staged orders use (current versions read only these).
ORDER_COLUMNS_USED = ('customer', 'ordered_at', 'order_total', 'status', 'payment_method')

# ---------------------------------------------------------------------------
# Staging


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "signup_date",
        normalize("country", "upper").alias("country_code"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    orders = current_orders(raw_orders, ORDER_COLUMNS_USED)
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        to_day("ordered_at").alias("order_date"),
        normalize("status").alias("order_status"),
        cents_to_dollars("order_total").alias("order_amount_usd"),
        normalize("payment_method").alias("payment_method"),
    )


def stg_orders_card_flag(orders: DataFrame) -> DataFrame:
    """Staged orders plus ``is_credit_card`` as an integer 1 or 0."""
    return orders.withColumn(
        "is_credit_card",
        F.when(F.col("payment_method") == "credit_card", 1).otherwise(0).cast("int"),
    )


# ---------------------------------------------------------------------------
# Intermediate and marts


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: count, total, average and date range of completed orders.

    The average is the exact sum over the number of non-NULL amounts, given
    as a double.
    """
    completed = orders.where(F.col("order_status") == "completed")
    return completed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_completed_orders"),
        F.sum("order_amount_usd").cast("decimal(26,2)").alias("lifetime_spend_usd"),
        (F.sum("order_amount_usd").cast("double") / F.count("order_amount_usd"))
        .alias("average_order_value_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
    )


def tier(spend: Column) -> Column:
    """Loyalty tier by lifetime spend in dollars."""
    return bucket([(spend >= 200, "Gold"), (spend >= 75, "Silver"), (spend > 0, "Bronze")], "Prospect")


def dim_customers(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Customers with zero-filled order measures and a loyalty tier."""
    joined = customers.join(summary, "customer_id", "left")
    spend = F.coalesce(F.col("lifetime_spend_usd"), F.lit(0).cast("decimal(26,2)"))
    return joined.select(
        "customer_id",
        "full_name",
        "email",
        "country_code",
        "signup_date",
        F.coalesce("total_completed_orders", F.lit(0).cast("bigint")).alias("total_completed_orders"),
        spend.alias("lifetime_spend_usd"),
        F.coalesce("average_order_value_usd", F.lit(0.0)).alias("average_order_value_usd"),
        "first_order_date",
        "most_recent_order_date",
        tier(spend).alias("customer_tier"),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order date: orders and ordering customers (any status), completed
    revenue and count, and the returned amount. Sums are 0 when nothing
    matches.

    Staged orders hold one row per order id, so counting ids counts distinct
    orders; only the customers need a distinct aggregate, which keeps Spark
    from duplicating every row for a second distinct count.
    """
    completed = F.col("order_status") == "completed"
    returned = F.col("order_status") == "returned"
    zero = F.lit(0).cast("decimal(26,2)")
    return orders.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_ordering_customers"),
        F.coalesce(F.sum(F.when(completed, F.col("order_amount_usd"))), zero)
        .cast("decimal(26,2)").alias("gross_revenue_usd"),
        F.coalesce(F.sum(F.when(returned, F.col("order_amount_usd"))), zero)
        .cast("decimal(26,2)").alias("returned_amount_usd"),
        F.count_if(completed).alias("completed_orders_count"),
    )


def daily_sales_approx(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily orders with an approximate count of distinct ordering customers.

    Each day keeps a DataSketches HLL sketch of its customer ids instead of
    the ids themselves, so memory per day is fixed and the shuffle carries
    sketches. Small days are counted exactly (the sketch stores individual
    hashes until it fills); with ``lg_config_k=14`` the relative standard
    error on large days is about 0.8%.
    """
    return orders.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias(
            "approx_ordering_customers"
        ),
    )


def negative_gross_days(daily: DataFrame) -> DataFrame:
    """Days whose completed gross revenue is negative; zero passes."""
    return daily.where(F.col("gross_revenue_usd") < 0).select("order_date", "gross_revenue_usd")


def daily_sales_checks(daily: DataFrame) -> list[Check]:
    return [
        Check("not_null_order_date", "not_null", column="order_date"),
        Check("not_null_gross_revenue_usd", "not_null", column="gross_revenue_usd"),
        Check("not_null_total_orders", "not_null", column="total_orders"),
        Check("unique_order_date", "unique", column="order_date"),
        Check("assert_total_revenue_positive", "expression",
              expression="not (gross_revenue_usd < 0)"),
    ]


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def run_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_customers(Sources(spark, source_dir).raw_customers)


def run_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_orders(Sources(spark, source_dir).raw_orders)


def run_stg_orders_card_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_orders_card_flag(stg_orders(Sources(spark, source_dir).raw_orders))


def run_customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_summary(stg_orders(Sources(spark, source_dir).raw_orders))


def run_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales(stg_orders(Sources(spark, source_dir).raw_orders))


def run_daily_approx_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales_approx(stg_orders(Sources(spark, source_dir).raw_orders))


def run_negative_gross_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_gross_days(daily_sales(stg_orders(Sources(spark, source_dir).raw_orders)))


def dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tiered customer dimension, not stored (the minimal sales slice)."""
    src = Sources(spark, source_dir)
    return dim_customers(
        stg_customers(src.raw_customers), customer_order_summary(stg_orders(src.raw_orders))
    )


def full_build(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Stage, build, check and store the sales tables below ``target_dir``.

    Staged orders are stored once and read by both marts. Both are staged and
    checked first: if a tier falls outside its accepted values or a day has
    negative gross revenue, the build stops with ``ChecksFailed`` and their
    tables stay as they were. Unknown order statuses are only reported.
    """
    src = Sources(spark, source_dir)
    publish_view(stg_customers(src.raw_customers), "sales_stg_customers")
    orders = publish_table(stg_orders(src.raw_orders), f"{target_dir}/stg_orders")
    daily = publish_table(daily_sales(orders), f"{target_dir}/_staging_fct_daily_sales")
    dim = dim_customers(stg_customers(src.raw_customers), customer_order_summary(orders))
    staged_dim = publish_table(dim, f"{target_dir}/_staging_dim_customers")
    checks = run_checks(orders, [
        Check("accepted_values_order_status", "accepted_values", column="order_status",
              values=ORDER_STATUSES),
    ]).unionByName(run_checks(staged_dim, [
        Check("not_null_dim_customer_id", "not_null", column="customer_id"),
        Check("unique_dim_customer_id", "unique", column="customer_id"),
        Check("accepted_values_customer_tier", "accepted_values", column="customer_tier",
              values=CUSTOMER_TIERS),
    ])).unionByName(run_checks(daily, daily_sales_checks(daily)))
    checks = publish_table(checks, f"{target_dir}/check_results")
    blocking = [
        f for f in failed_checks(checks)
        if f[0] in ("assert_total_revenue_positive", "accepted_values_customer_tier")
    ]
    if blocking:
        raise ChecksFailed(f"sales build stopped by failing checks: {blocking}")
    daily = publish_table(daily, f"{target_dir}/fct_daily_sales")
    dim_table = publish_table(staged_dim, f"{target_dir}/dim_customers")
    return {"orders": orders, "daily": daily, "dim_customers": dim_table, "checks": checks}


def publish_daily_if_clean(
    spark: SparkSession, source_dir: str, target_path: str, staging_path: str
) -> DataFrame:
    """Build daily sales, audit it and publish it only if every check passes."""
    daily = daily_sales(stg_orders(Sources(spark, source_dir).raw_orders))
    return audit_and_publish(daily, daily_sales_checks(daily), target_path, staging_path)


def run_audited_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "sales-audit")
    return publish_daily_if_clean(
        spark, source_dir, f"{work}/fct_daily_sales", f"{work}/_staging_fct_daily_sales"
    )


def run_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full sales build; returns the stored customer dimension."""
    return full_build(spark, source_dir, new_work_dir(spark, "sales"))["dim_customers"]


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

CURRENT_ORDERS_SQL = current_versions_sql(
    "raw_orders", "id", ["updated_at", "loaded_at"],
    ['id', 'customer', 'ordered_at', 'order_total', 'status', 'payment_method', 'updated_at', 'loaded_at'],
)

STG_ORDERS_SQL = f"""
select id as order_id, customer as customer_id, cast(ordered_at as date) as order_date,
       lower(trim(status)) as order_status,
       cast(cast(order_total as decimal(18,0)) * 0.01 as decimal(16,2)) as order_amount_usd,
       lower(trim(payment_method)) as payment_method
from ({CURRENT_ORDERS_SQL})
"""

STG_ORDERS_CARD_FLAG_SQL = f"""
select *, cast(case when payment_method = 'credit_card' then 1 else 0 end as integer) as is_credit_card
from ({STG_ORDERS_SQL})
"""

STG_CUSTOMERS_SQL = """
select id as customer_id, first_name, last_name,
       trim(first_name) || ' ' || trim(last_name) as full_name,
       email, signup_date, upper(trim(country)) as country_code
from raw_customers
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
select customer_id, cast(count(*) as bigint) as total_completed_orders,
       cast(sum(order_amount_usd) as decimal(26,2)) as lifetime_spend_usd,
       cast(sum(order_amount_usd) as double) / count(order_amount_usd) as average_order_value_usd,
       min(order_date) as first_order_date, max(order_date) as most_recent_order_date
from ({STG_ORDERS_SQL}) where order_status = 'completed'
group by customer_id
"""

DIM_CUSTOMERS_SQL = f"""
with s as ({CUSTOMER_ORDER_SUMMARY_SQL}), c as ({STG_CUSTOMERS_SQL})
select c.customer_id, c.full_name, c.email, c.country_code, c.signup_date,
       coalesce(s.total_completed_orders, 0) as total_completed_orders,
       coalesce(s.lifetime_spend_usd, 0) as lifetime_spend_usd,
       coalesce(s.average_order_value_usd, 0.0) as average_order_value_usd,
       s.first_order_date, s.most_recent_order_date,
       case when coalesce(s.lifetime_spend_usd, 0) >= 200 then 'Gold'
            when coalesce(s.lifetime_spend_usd, 0) >= 75 then 'Silver'
            when coalesce(s.lifetime_spend_usd, 0) > 0 then 'Bronze'
            else 'Prospect' end as customer_tier
from c left join s on c.customer_id = s.customer_id
"""

DAILY_SALES_SQL = f"""
select order_date,
       cast(count(distinct order_id) as bigint) as total_orders,
       cast(count(distinct customer_id) as bigint) as total_ordering_customers,
       cast(coalesce(sum(order_amount_usd) filter (where order_status = 'completed'), 0)
            as decimal(26,2)) as gross_revenue_usd,
       cast(coalesce(sum(order_amount_usd) filter (where order_status = 'returned'), 0)
            as decimal(26,2)) as returned_amount_usd,
       cast(count(*) filter (where order_status = 'completed') as bigint) as completed_orders_count
from ({STG_ORDERS_SQL})
group by order_date
"""

NEGATIVE_GROSS_DAYS_SQL = f"""
select order_date, gross_revenue_usd from ({DAILY_SALES_SQL}) where gross_revenue_usd < 0
"""

AUDIT_DAILY_SALES_SQL = f"""
with d as ({DAILY_SALES_SQL})
select 'not_null_order_date' as check_name, cast(count(*) filter (where order_date is null) as bigint) as failures from d
union all select 'not_null_gross_revenue_usd', cast(count(*) filter (where gross_revenue_usd is null) as bigint) from d
union all select 'not_null_total_orders', cast(count(*) filter (where total_orders is null) as bigint) from d
union all select 'unique_order_date', cast(count(*) as bigint) from
    (select order_date from d where order_date is not null group by order_date having count(*) > 1)
union all select 'assert_total_revenue_positive', cast(count(*) filter (where gross_revenue_usd < 0) as bigint) from d
"""

AUDIT_DAILY_SALES_STATUS_SQL = f"""
select check_name, failures, case when failures = 0 then 'pass' else 'fail' end as status
from ({AUDIT_DAILY_SALES_SQL})
"""
