"""Reports that explain what the other tables show: why revenue disagrees, how
customers change tier and status, which products sell together, how late
payments settle, and which supply costs are ambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import bucket, cents_to_dollars, differs, normalize, to_day
from martforge.operators.versions import current_orders, current_transactions, current_versions_sql
from martforge.plans import finance, sales, subs
from martforge.sources.tables import RAW_SCHEMAS, Sources

MONEY = "decimal(26,2)"
DAY_MICROS = 86_400_000_000
DAY_KEY = ["customer_id", "transaction_date"]


def tier_history(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """The days on which a customer's lifetime spend moved them to another loyalty tier.

    Orders are first summed per customer and day, so a busy customer has one
    row a day in the running total.
    """
    completed = current_orders(raw_orders).where(normalize("status") == "completed")
    days = completed.select(
        F.col("customer").alias("customer_id"), to_day("ordered_at").alias("tier_since"),
        cents_to_dollars("order_total").alias("amount"),
    ).groupBy("customer_id", "tier_since").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")).join(
        raw_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    in_order = Window.partitionBy("customer_id").orderBy("tier_since")
    spend = F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY)
    tiers = days.withColumn("lifetime_spend_usd", spend).withColumn("customer_tier", sales.tier(F.col("lifetime_spend_usd")))
    before = F.lag("customer_tier", 1, "Prospect").over(in_order)
    return tiers.withColumn("previous_tier", before).where("previous_tier != customer_tier").select(
        "customer_id", "tier_since", "previous_tier", "customer_tier", "lifetime_spend_usd")


def status_changes(history: DataFrame, extract_times: DataFrame) -> DataFrame:
    """Customers by subscription status at one extract and at the next.

    ``history`` is a type 2 history and ``extract_times`` has ``loaded_at``. A
    customer without a version in force has status NULL. The extracts are few,
    so they are broadcast.
    """
    calendar = extract_times.select("loaded_at").distinct().withColumn(
        "period_start", F.lag("loaded_at").over(Window.orderBy("loaded_at"))).select("period_start", F.col("loaded_at").alias("period_end"))

    def status_at(end: str, name: str) -> DataFrame:
        in_force = (F.col("valid_from") <= F.col(end)) & (F.col("valid_to").isNull() | (F.col(end) < F.col("valid_to")))
        return history.join(F.broadcast(calendar.where("period_start is not null")), in_force).select(
            "customer_id", "period_start", "period_end", F.col("subscription_status").alias(name))

    keys = ["customer_id", "period_start", "period_end"]
    return status_at("period_start", "from_status").join(status_at("period_end", "to_status"), keys, "full").groupBy(
        "period_start", "period_end", "from_status", "to_status").agg(F.count("*").alias("customers"))


def products_bought_together(raw_orders: DataFrame, raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Orders that contain two products, and how much more often than chance (the lift).

    An order's products are a set, at most as large as the fixed product list,
    and pairs are counted in each task before they are shuffled.
    """
    bought = raw_items.join(raw_products.select("sku"), "sku", "left_semi").join(
        raw_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    baskets = bought.groupBy("order_id").agg(F.sort_array(F.collect_set("sku")).alias("products"))
    single = baskets.select(F.explode("products").alias("sku")).groupBy("sku").agg(F.count("*").alias("orders"))
    pairs = baskets.select("products", F.posexplode("products").alias("place", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"),
    ).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        product = single.join(raw_products, "sku").select(
            F.col("sku").alias(f"product_{side}"), F.col("name").alias(f"product_name_{side}"),
            F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(product, f"product_{side}")
    every = baskets.agg(F.count("*").alias("baskets"))  # one row
    together, chance = F.col("orders_together").cast("double"), F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(F.broadcast(every)).select(
        "product_a", "product_b", "product_name_a", "product_name_b", "orders_together", "orders_a", "orders_b",
        (together * F.col("baskets") / chance).alias("lift"))


def exact_percentiles(values: DataFrame, by: str, value: str, width: int, percents: dict[str, int]) -> DataFrame:
    """The least ``value`` (a whole number) that at least so many percent of a group's values don't exceed.

    Values are first counted in bins of ``width``. Only the bin that holds a
    percentile is then sorted, so no group is ever sorted or collected whole.
    """
    binned = values.withColumn("bin", F.floor(F.col(value) / width))
    bins = Window.partitionBy(by).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = binned.groupBy(by, "bin").agg(F.count("*").alias("here")).withColumn("upto", F.sum("here").over(bins))
    counts = counts.withColumn("all", F.sum("here").over(Window.partitionBy(by)))
    wanted = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.lit(p).alias("percent")) for n, p in percents.items())))
    found = counts.withColumn("wanted", wanted).select(by, "bin", "upto", "here", "all", "wanted.*").where(
        "100 * upto >= percent * all and 100 * (upto - here) < percent * all")
    inside = Window.partitionBy(by, "name").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = binned.groupBy(by, "bin", value).agg(F.count("*").alias("equal")).join(found, [by, "bin"]).withColumn(
        "rank", F.col("upto") - F.col("here") + F.sum("equal").over(inside))
    reached = ranked.where("100 * rank >= percent * all")
    return reached.groupBy(by).agg(*(F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents))


def settlement_delay(raw_transactions: DataFrame) -> DataFrame:
    """How long pending transactions took to settle, per payment method."""
    rows = raw_transactions.select(
        "transaction_id", "updated_at", normalize("status").alias("status"), normalize("payment_method").alias("payment_method"))
    pending = rows.where("status = 'pending'").groupBy("transaction_id").agg(
        F.min(F.struct("updated_at", "payment_method")).alias("first")).select(
        "transaction_id", F.col("first.updated_at").alias("pending_at"), "first.payment_method")
    settled = rows.where("status in ('completed', 'refunded', 'failed')").select("transaction_id", "updated_at").join(
        pending, "transaction_id").where("updated_at > pending_at").groupBy("transaction_id").agg(
        F.min("updated_at").alias("settled_at"))
    gap = F.col("settled_at") - F.col("pending_at")  # an interval, free of time zones
    parts = {"DAY": DAY_MICROS, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    micros = sum((F.extract(F.lit(part), gap).cast("decimal(14,6)") * size for part, size in parts.items()), F.lit(0)).cast("long")
    delays = pending.join(settled, "transaction_id", "left").select("payment_method", micros.alias("micros"))
    counts = delays.groupBy("payment_method").agg(
        F.count("micros").alias("settled_count"), F.count_if(F.col("micros").isNull()).alias("unsettled_count"),
        F.sum(F.col("micros").cast("decimal(38,0)")).cast("double").alias("total"))
    percentiles = exact_percentiles(
        delays.where("micros is not null"), "payment_method", "micros", 3_600_000_000, {"median": 50, "p90": 90})
    return counts.join(percentiles, "payment_method", "left").select(
        "payment_method", "settled_count", "unsettled_count",
        (F.col("total") / F.nullif(F.col("settled_count"), F.lit(0)) / DAY_MICROS).alias("average_days"),
        (F.col("median") / DAY_MICROS).alias("median_days"), (F.col("p90") / DAY_MICROS).alias("p90_days"))


def supply_price_changes(raw_supplies: DataFrame, raw_products: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Supplies listed for one product at different costs, and the items this makes ambiguous."""
    changed = raw_supplies.groupBy(F.col("id").alias("supply_id"), F.col("sku").alias("product_id")).agg(
        F.min("name").alias("supply_name"), F.count_distinct("cost").alias("cost_count"),
        F.min("cost").alias("lowest"), F.max("cost").alias("highest")).where("cost_count > 1")
    items = raw_items.select(F.col("sku").alias("product_id"), "id").join(
        changed.select("product_id"), "product_id", "left_semi").groupBy("product_id").agg(
        F.count_distinct("id").alias("items"))
    names = raw_products.select(F.col("sku").alias("product_id"), F.col("name").alias("product_name"))
    return changed.join(names, "product_id", "left").join(items, "product_id", "left").select(
        "supply_id", "product_id", "supply_name", "product_name", "cost_count",
        cents_to_dollars("lowest", 16, 2).alias("lowest_cost"), cents_to_dollars("highest", 16, 2).alias("highest_cost"),
        F.coalesce("items", F.lit(0)).alias("order_item_count"))


def discrepancy_causes(legacy_summary: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Why legacy and new revenue disagree on a customer-day, by the first change that makes them agree.

    The changes are the legacy system's habits: refunds enter as negative
    amounts, failed payments are left out, or both.
    """
    status, amount = normalize("status"), F.coalesce(cents_to_dollars("amount_cents"), F.lit(0))
    signed = F.when(status == "refunded", -F.abs(amount)).otherwise(amount)
    failed = F.coalesce(status == "failed", F.lit(False))
    money = {
        "net_revenue_usd": amount, "refund_sign": signed, "failed_payments": F.when(~failed, amount).otherwise(0),
        "refund_sign_and_failed_payments": F.when(~failed, signed).otherwise(0)}
    days = current_transactions(raw_transactions).groupBy(*DAY_KEY).agg(
        *(F.sum(value).cast(MONEY).alias(name) for name, value in money.items()),
        F.count("*").alias("transaction_count"), F.every(failed).alias("all_failed"))
    changes = list(money)[1:]
    rows = finance.legacy_reconciliation_rows(legacy_summary, days).join(
        days.select(*DAY_KEY, *changes, "all_failed"), DAY_KEY, "left")
    first_day = days.agg(F.min("transaction_date").alias("first_day"))  # one row
    legacy, new = F.col("legacy_net_revenue_usd"), F.col("new_net_revenue_usd")
    source = F.col("source")
    disagree = (source != "in_both") | differs(legacy, new)
    cause = bucket([
        ((source == "in_new_only") & F.col("all_failed"), "failed_payments"),
        ((source == "in_legacy_only") & (F.col("transaction_date") < F.col("first_day")), "before_new_data"),
        *(((source == "in_both") & ~differs(legacy, F.col(change)), change) for change in changes)], "unexplained")
    return rows.where(disagree).join(F.broadcast(first_day)).groupBy(
        F.when(source == "in_both", "value_discrepancies").otherwise(source).alias("match_status"), cause.alias("cause"),
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.coalesce(legacy, F.lit(0)) - F.coalesce(new, F.lit(0))).cast("decimal(38,2)").alias("revenue_diff"))


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def run_tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return tier_history(src.raw_customers, src.raw_orders)


def run_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_changes(subs.run_snapshot(spark, source_dir), Sources(spark, source_dir).raw_subscription_extracts)


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return products_bought_together(src.raw_orders, src.raw_order_items, src.raw_products)


def run_settlement_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return settlement_delay(Sources(spark, source_dir).raw_transactions)


def run_supply_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return supply_price_changes(src.raw_supplies, src.raw_products, src.raw_order_items)


def run_discrepancy_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return discrepancy_causes(src.legacy_revenue_summary, src.raw_transactions)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.


def _columns(table: str) -> list[str]:
    return [c.split(" ")[0] for c in RAW_SCHEMAS[table].split(", ")]


TIER_HISTORY_SQL = f"""
with o as ({current_versions_sql("raw_orders", "id", ["updated_at", "loaded_at"], _columns("raw_orders"))}),
     d as (select customer, cast(ordered_at as date) as day, coalesce(sum(order_total), 0) as cents from o
           where lower(trim(status)) = 'completed' and customer in (select id from raw_customers) group by 1, 2),
     s as (select customer, day, sum(cents) over (partition by customer order by day) as cents from d),
     t as (select *, case when cents >= 20000 then 'Gold' when cents >= 7500 then 'Silver' when cents > 0 then 'Bronze'
                     else 'Prospect' end as tier from s),
     p as (select *, coalesce(lag(tier) over (partition by customer order by day), 'Prospect') as previous from t)
select customer as customer_id, day as tier_since, previous as previous_tier, tier as customer_tier,
       cast(cast(cents as decimal(24,0)) * 0.01 as decimal(26,2)) as lifetime_spend_usd
from p where previous <> tier
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
with i as (select distinct order_id, sku from raw_order_items
           where order_id in (select id from raw_orders) and sku in (select sku from raw_products)),
     n as (select sku, count(*) as orders from i group by sku)
select a.sku as product_a, b.sku as product_b, any_value(pa.name) as product_name_a, any_value(pb.name) as product_name_b,
       count(*) as orders_together, any_value(na.orders) as orders_a, any_value(nb.orders) as orders_b,
       count(*)::double * (select count(distinct order_id) from i) / (any_value(na.orders)::double * any_value(nb.orders)) as lift
from i a join i b on a.order_id = b.order_id and a.sku < b.sku
join n na on na.sku = a.sku join n nb on nb.sku = b.sku
join raw_products pa on pa.sku = a.sku join raw_products pb on pb.sku = b.sku
group by a.sku, b.sku
"""

SETTLEMENT_DELAY_SQL = """
with r as (select transaction_id, updated_at, lower(trim(status)) as status, lower(trim(payment_method)) as method
           from raw_transactions),
     p as (select transaction_id, updated_at as pending_at, method from r where status = 'pending'
           qualify row_number() over (partition by transaction_id order by updated_at, method) = 1),
     s as (select p.transaction_id, min(r.updated_at) as settled_at from p join r on r.transaction_id = p.transaction_id
           and r.updated_at > p.pending_at and r.status in ('completed', 'refunded', 'failed') group by 1),
     d as (select method, epoch_us(settled_at) - epoch_us(pending_at) as delay from p left join s using (transaction_id)),
     c as (select method, delay, count(*) over (partition by method order by delay) as upto,
                  count(*) over (partition by method) as n from d where delay is not null),
     q as (select method, min(delay) filter (where 100 * upto >= 50 * n) as median,
                  min(delay) filter (where 100 * upto >= 90 * n) as p90 from c group by method)
select method as payment_method, count(delay) as settled_count, count(*) - count(delay) as unsettled_count,
       avg(delay) / 86400000000.0 as average_days, any_value(median) / 86400000000.0 as median_days,
       any_value(p90) / 86400000000.0 as p90_days
from d left join q using (method) group by method
"""

SUPPLY_PRICE_CHANGES_SQL = """
with c as (select id, sku, min(name) as name, count(distinct cost) as costs, min(cost) as low, max(cost) as high
           from raw_supplies group by id, sku having count(distinct cost) > 1)
select c.id as supply_id, c.sku as product_id, c.name as supply_name, p.name as product_name, c.costs as cost_count,
       cast(cast(low as decimal(14,0)) * 0.01 as decimal(16,2)) as lowest_cost,
       cast(cast(high as decimal(14,0)) * 0.01 as decimal(16,2)) as highest_cost,
       (select count(distinct i.id) from raw_order_items i where i.sku = c.sku) as order_item_count
from c left join raw_products p on p.sku = c.sku
"""

DISCREPANCY_CAUSES_SQL = f"""
with t as ({current_versions_sql("raw_transactions", "transaction_id", ["updated_at"], _columns("raw_transactions"))}),
     a as (select customer_id, transaction_date, coalesce(amount_cents, 0) as cents, lower(trim(status)) as status from t),
     g as (select *, case when status = 'refunded' then -abs(cents) else cents end as signed from a),
     n as (select customer_id, transaction_date, sum(cents) as net, sum(signed) as sign_net,
                  sum(case when status = 'failed' then 0 else cents end) as paid_net,
                  sum(case when status = 'failed' then 0 else signed end) as both_net,
                  bool_and(status = 'failed') as all_failed from g group by 1, 2),
     l as (select customer_id, revenue_date, total_revenue_usd * 100 as cents from legacy_revenue_summary),
     f as (select l.customer_id as lc, n.customer_id as nc, coalesce(l.cents, 0) - coalesce(n.net, 0) as diff,
                  l.revenue_date, l.cents, n.* from l full outer join n
           on l.customer_id = n.customer_id and l.revenue_date = n.transaction_date)
select case when lc is null then 'in_new_only' when nc is null then 'in_legacy_only' else 'value_discrepancies' end as match_status,
       case when lc is null then case when all_failed then 'failed_payments' else 'unexplained' end
            when nc is null then case when revenue_date < (select min(transaction_date) from n) then 'before_new_data'
                                      else 'unexplained' end
            when abs(cents - sign_net) <= 1 then 'refund_sign' when abs(cents - paid_net) <= 1 then 'failed_payments'
            when abs(cents - both_net) <= 1 then 'refund_sign_and_failed_payments' else 'unexplained' end as cause,
       count(*) as row_count, cast(sum(diff) * 0.01 as decimal(38,2)) as revenue_diff
from f where lc is null or nc is null or abs(diff) > 1
group by 1, 2
"""
