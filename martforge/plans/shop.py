"""Shop domain: stores, products, supplies, customers, orders and their items.

Staging models rename and type the raw columns; marts enrich items with
product facts and supply cost, roll items up to orders, and roll orders up
to customer lifetime value. ``run_full_build`` stages, stores every mart,
runs the shop checks and returns the customer mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import bucket, cents_to_dollars, flag, surrogate_key, to_day
from martforge.operators.contracts import Contract, enforce
from martforge.operators.incremental import backfill
from martforge.operators.quality import Check, ChecksFailed, not_null, run_checks
from martforge.operators.versions import current_orders, current_versions_sql
from martforge.session import new_work_dir
from martforge.sources.sinks import publish_table, publish_view, replace_table
from martforge.sources.tables import Sources

# Raw order columns the staged orders use (current versions read only these).
ORDER_COLUMNS_USED = ('customer', 'store_id', 'ordered_at', 'subtotal', 'tax_paid', 'order_total')

# A customer with more orders than this is numbered day by day.
BUSY_CUSTOMER_ORDERS = 100_000

# ---------------------------------------------------------------------------
# Staging


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name")
    )


def stg_locations(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        "tax_rate",
        to_day("opened_at").alias("opened_date"),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return raw_order_items.select(
        F.col("id").alias("order_item_id"), "order_id", F.col("sku").alias("product_id")
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Current version of each order, cents kept and dollars added."""
    orders = current_orders(raw_orders, ORDER_COLUMNS_USED)
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        F.col("subtotal").alias("subtotal_cents"),
        F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        cents_to_dollars("subtotal").alias("subtotal"),
        cents_to_dollars("tax_paid").alias("tax_paid"),
        cents_to_dollars("order_total").alias("order_total"),
        to_day("ordered_at").alias("order_date"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products with dollar prices; a type must match exactly to flag food or drink."""
    return raw_products.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        flag(F.col("type") == "food").alias("is_food_item"),
        flag(F.col("type") == "beverage").alias("is_drink_item"),
    )


def stg_supplies(raw_supplies: DataFrame) -> DataFrame:
    return raw_supplies.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


# ---------------------------------------------------------------------------
# Marts


def order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Each item with its order date, product facts and the product's total
    supply cost.

    Supplies are summed per product before the join, so a product with many
    supplies still matches each item once. Products and per-product costs are
    dimension-sized; adaptive execution broadcasts them when their measured
    size allows, which also keeps a very popular product from becoming one
    hot shuffle partition.
    """
    supply_cost = supplies.groupBy("product_id").agg(
        F.sum("supply_cost").cast("decimal(26,2)").alias("supply_cost")
    )
    order_dates = orders.select("order_id", "order_date")
    product_facts = products.select(
        "product_id", "product_name", "product_price", "is_food_item", "is_drink_item"
    )
    return (
        items.join(order_dates, "order_id", "left")
        .join(product_facts, "product_id", "left")
        .join(supply_cost, "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "order_date",
            "product_name",
            "product_price",
            "is_food_item",
            "is_drink_item",
            "supply_cost",
        )
    )


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders 1, 2, ... by order date, ties by order id.

    A single busy account (a walk-in guest) can own a large share of all
    orders, so no task sorts all of its orders. The orders of such an account
    are numbered day by day, and each number is raised by the count of the
    account's orders on earlier days. Busy accounts are few, so these counts
    are sent to every task and only the orders themselves are shuffled, once.
    NULL customers are numbered together.
    """
    busy = orders.groupBy("customer_id").count().where(F.col("count") > BUSY_CUSTOMER_ORDERS)
    busy = busy.select(F.col("customer_id").alias("_busy"))
    days = orders.join(F.broadcast(busy), orders["customer_id"].eqNullSafe(busy["_busy"])).groupBy(
        F.col("customer_id").alias("_cust"), F.col("order_date").alias("_day")).agg(F.count(F.lit(1)).alias("_orders"))
    earlier = Window.partitionBy("_cust").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_cust", "_day", F.coalesce(F.sum("_orders").over(earlier), F.lit(0)).alias("_before"))
    placed = orders.join(
        F.broadcast(offsets),
        orders["customer_id"].eqNullSafe(offsets["_cust"]) & orders["order_date"].eqNullSafe(offsets["_day"]), "left")
    # each day of a busy account has a count of its own; other customers have none and are numbered at once
    together = Window.partitionBy("customer_id", "_before")
    number = F.row_number().over(together.orderBy("order_date", "order_id")) + F.coalesce("_before", F.lit(0))
    return placed.select(*orders.columns, number.cast("int").alias("customer_order_number"))


def orders_mart(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each current order with its item roll-up and the customer's order number.

    Items are aggregated per order before joining, so orders never multiply;
    an order without items keeps NULL in the seven item columns.
    """
    rollup = items.groupBy("order_id").agg(
        F.sum("supply_cost").cast("decimal(26,2)").alias("order_cost"),
        F.sum("product_price").cast("decimal(26,2)").alias("order_items_subtotal"),
        F.count_if(F.col("is_food_item")).alias("count_food_items"),
        F.count_if(F.col("is_drink_item")).alias("count_drink_items"),
        F.count(F.lit(1)).alias("count_order_items"),
    )
    return customer_order_sequence(orders).join(rollup, "order_id", "left").select(
        *orders.columns,
        "order_cost",
        "order_items_subtotal",
        "count_food_items",
        "count_drink_items",
        "count_order_items",
        (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"),
        "customer_order_number",
    )


def customers_mart(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer lifetime value: order count, first and last dates, spend.

    Orders are current versions (one row per order id), so counting rows
    counts distinct orders. Orders are aggregated per customer before the join;
    a customer without orders has NULL measures and type ``new``.
    """
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("order_id").alias("count_lifetime_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("subtotal").alias("lifetime_spend_pretax"),
        F.sum("tax_paid").alias("lifetime_tax_paid"),
        F.sum("order_total").alias("lifetime_spend"),
    )
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "count_lifetime_orders",
        "first_order_date",
        "last_order_date",
        F.col("lifetime_spend_pretax").cast("decimal(26,2)").alias("lifetime_spend_pretax"),
        F.col("lifetime_tax_paid").cast("decimal(26,2)").alias("lifetime_tax_paid"),
        F.col("lifetime_spend").cast("decimal(26,2)").alias("lifetime_spend"),
        bucket([(F.col("count_lifetime_orders") > 1, "returning")], "new").alias("customer_type"),
    )


def money_identity_check(orders: DataFrame) -> DataFrame:
    """Staged orders where total minus tax differs from subtotal (NULL passes)."""
    return orders.where(~(F.col("order_total") - F.col("tax_paid") == F.col("subtotal")))


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def run_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_customers(Sources(spark, source_dir).raw_customers)


def run_stg_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_locations(Sources(spark, source_dir).raw_stores)


def run_stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_order_items(Sources(spark, source_dir).raw_order_items)


def run_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_orders(Sources(spark, source_dir).raw_orders)


def run_stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_products(Sources(spark, source_dir).raw_products)


def run_stg_supplies(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_supplies(Sources(spark, source_dir).raw_supplies)


def run_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return order_items(
        stg_order_items(src.raw_order_items),
        stg_orders(src.raw_orders),
        stg_products(src.raw_products),
        stg_supplies(src.raw_supplies),
    )


def run_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    orders = stg_orders(src.raw_orders)
    items = order_items(
        stg_order_items(src.raw_order_items),
        orders,
        stg_products(src.raw_products),
        stg_supplies(src.raw_supplies),
    )
    return orders_mart(orders, items)


def run_money_identity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return money_identity_check(stg_orders(Sources(spark, source_dir).raw_orders))


def declared_checks(table: str, built: dict[str, DataFrame]) -> list[Check]:
    """The tests a shop table declares; parents are among the models built before it."""
    key = {"locations": "location_id", "products": "product_id", "supplies": "supply_uuid",
           "order_items": "order_item_id", "orders": "order_id", "customers": "customer_id"}[table]
    checks = [Check(f"not_null_{table}_{key}", "not_null", column=key), Check(f"unique_{table}_{key}", "unique", column=key)]
    if table == "order_items":
        checks.append(Check("relationships_order_items_order_id", "relationships", column="order_id",
                            parent=built["stg_orders"], parent_field="order_id"))
    elif table == "orders":
        checks += [
            Check("orders_total_identity", "expression", expression="order_total - tax_paid = subtotal"),
            Check("orders_items_subtotal_identity", "expression", expression="order_items_subtotal = subtotal"),
            Check("relationships_orders_customer_id", "relationships", column="customer_id",
                  parent=built["stg_customers"], parent_field="customer_id"),
        ]
    elif table == "customers":
        checks += [
            Check("accepted_values_customers_customer_type", "accepted_values",
                  column="customer_type", values=("new", "returning")),
            Check("customers_lifetime_spend_identity", "expression",
                  expression="lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend"),
        ]
    return checks


def full_build(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Stage the raw shop tables and store every mart below ``target_dir``, each
    followed by its checks; returns the stored tables plus ``checks``.

    Each mart is read back from storage by the next one, so nothing upstream
    is recomputed and lineage stays short. Failed checks are reported, not
    fatal: the raw tables are known to hold some. Rerunning on the same input
    rewrites the same tables.
    """
    src = Sources(spark, source_dir)
    out = {"stg_customers": stg_customers(src.raw_customers)}
    # staging models are views: named in the session, computed when queried
    for name, model in (("shop_stg_customers", out["stg_customers"]),
                        ("shop_stg_order_items", stg_order_items(src.raw_order_items))):
        publish_view(model, name)
    results = []

    def store(name: str, model: DataFrame) -> DataFrame:
        out[name] = publish_table(model, f"{target_dir}/{name}")
        results.extend(run_checks(out[name], declared_checks(name, out)).collect())
        return out[name]

    store("locations", stg_locations(src.raw_stores))
    products = store("products", stg_products(src.raw_products))
    supplies = store("supplies", stg_supplies(src.raw_supplies))
    orders = out["stg_orders"] = publish_table(stg_orders(src.raw_orders), f"{target_dir}/stg_orders")
    items = store("order_items", order_items(stg_order_items(src.raw_order_items), orders, products, supplies))
    customers_orders = store("orders", orders_mart(orders, items))
    store("customers", customers_mart(out["stg_customers"], customers_orders))
    out["checks"] = publish_table(
        spark.createDataFrame(results, "check_name string, failures bigint, status string"),
        f"{target_dir}/check_results")
    return out


STG_ORDERS_COLUMNS = (
    ("order_id", "string"), ("location_id", "string"), ("customer_id", "string"),
    ("subtotal_cents", "bigint"), ("tax_paid_cents", "bigint"), ("order_total_cents", "bigint"),
    ("subtotal", "decimal(16,2)"), ("tax_paid", "decimal(16,2)"), ("order_total", "decimal(16,2)"),
    ("order_date", "date"),
)


def add_paid_flag(spark: SparkSession, table_path: str) -> DataFrame:
    """Backfill ``is_paid`` into the stored order table.

    The column is added as nullable and every row is filled (paid when the
    total is known and positive). The rewritten files declare the column as
    required, so none of them can hold a NULL in it. A not-null check must then
    find nothing, and the table must meet its contract.
    """
    stored = spark.read.parquet(table_path)
    paid = F.coalesce(F.col("order_total_cents") > 0, F.lit(False))
    filled = replace_table(backfill(stored, "is_paid", paid), table_path)
    if not not_null(filled, "is_paid").isEmpty():
        raise ChecksFailed("is_paid still has NULL values after the backfill")
    required = Contract(
        name="stg_orders",
        columns=STG_ORDERS_COLUMNS + (("is_paid", "boolean"),),
        not_null=("order_id", "is_paid"),
        primary_key="order_id",
    )
    enforce(filled, required)
    return filled


def run_paid_flag_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staged shop orders, then backfill the ``is_paid`` column."""
    path = f"{new_work_dir(spark, 'shop-backfill')}/stg_orders"
    publish_table(stg_orders(Sources(spark, source_dir).raw_orders), path, read_back=False)
    return add_paid_flag(spark, path)


def run_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full shop build; returns the stored customer mart."""
    return full_build(spark, source_dir, new_work_dir(spark, "shop"))["customers"]


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

CURRENT_ORDERS_SQL = current_versions_sql(
    "raw_orders", "id", ["updated_at", "loaded_at"],
    ['id', 'customer', 'store_id', 'ordered_at', 'subtotal', 'tax_paid', 'order_total', 'updated_at', 'loaded_at'],
)

STG_ORDERS_SQL = f"""
select id as order_id, store_id as location_id, customer as customer_id,
       subtotal as subtotal_cents, tax_paid as tax_paid_cents, order_total as order_total_cents,
       cast(cast(subtotal as decimal(18,0)) * 0.01 as decimal(16,2)) as subtotal,
       cast(cast(tax_paid as decimal(18,0)) * 0.01 as decimal(16,2)) as tax_paid,
       cast(cast(order_total as decimal(18,0)) * 0.01 as decimal(16,2)) as order_total,
       cast(ordered_at as date) as order_date
from ({CURRENT_ORDERS_SQL})
"""

STG_CUSTOMERS_SQL = "select id as customer_id, name as customer_name from raw_customers"

STG_LOCATIONS_SQL = """
select id as location_id, name as location_name, tax_rate, cast(opened_at as date) as opened_date
from raw_stores
"""

STG_ORDER_ITEMS_SQL = "select id as order_item_id, order_id, sku as product_id from raw_order_items"

STG_PRODUCTS_SQL = """
select sku as product_id, name as product_name, type as product_type,
       description as product_description,
       cast(cast(price as decimal(18,0)) * 0.01 as decimal(16,2)) as product_price,
       coalesce(type = 'food', false) as is_food_item,
       coalesce(type = 'beverage', false) as is_drink_item
from raw_products
"""

STG_SUPPLIES_SQL = """
select md5(coalesce(cast(id as varchar), '_null_') || '-' || coalesce(cast(sku as varchar), '_null_'))
           as supply_uuid,
       id as supply_id, sku as product_id, name as supply_name,
       cast(cast(cost as decimal(18,0)) * 0.01 as decimal(16,2)) as supply_cost,
       perishable as is_perishable_supply
from raw_supplies
"""

ORDER_ITEMS_SQL = f"""
with o as ({STG_ORDERS_SQL}),
     p as ({STG_PRODUCTS_SQL}),
     s as (select product_id, cast(sum(supply_cost) as decimal(26,2)) as supply_cost
           from ({STG_SUPPLIES_SQL}) group by product_id)
select i.order_item_id, i.order_id, i.product_id, o.order_date, p.product_name, p.product_price,
       p.is_food_item, p.is_drink_item, s.supply_cost
from ({STG_ORDER_ITEMS_SQL}) i
left join o on i.order_id = o.order_id
left join p on i.product_id = p.product_id
left join s on i.product_id = s.product_id
"""

ORDERS_MART_SQL = f"""
with o as ({STG_ORDERS_SQL}),
     r as (select order_id,
                  cast(sum(supply_cost) as decimal(26,2)) as order_cost,
                  cast(sum(product_price) as decimal(26,2)) as order_items_subtotal,
                  cast(count(*) filter (where is_food_item) as bigint) as count_food_items,
                  cast(count(*) filter (where is_drink_item) as bigint) as count_drink_items,
                  cast(count(*) as bigint) as count_order_items
           from ({ORDER_ITEMS_SQL}) group by order_id)
select o.*, r.order_cost, r.order_items_subtotal, r.count_food_items, r.count_drink_items,
       r.count_order_items, r.count_food_items > 0 as is_food_order,
       r.count_drink_items > 0 as is_drink_order,
       cast(row_number() over (partition by o.customer_id order by o.order_date, o.order_id) as integer)
           as customer_order_number
from o left join r on o.order_id = r.order_id
"""

CUSTOMERS_MART_SQL = f"""
with o as ({STG_ORDERS_SQL}),
     a as (select customer_id, cast(count(distinct order_id) as bigint) as count_lifetime_orders,
                  min(order_date) as first_order_date, max(order_date) as last_order_date,
                  cast(sum(subtotal) as decimal(26,2)) as lifetime_spend_pretax,
                  cast(sum(tax_paid) as decimal(26,2)) as lifetime_tax_paid,
                  cast(sum(order_total) as decimal(26,2)) as lifetime_spend
           from o where customer_id is not null group by customer_id)
select c.id as customer_id, c.name as customer_name, a.count_lifetime_orders,
       a.first_order_date, a.last_order_date, a.lifetime_spend_pretax, a.lifetime_tax_paid,
       a.lifetime_spend,
       case when a.count_lifetime_orders > 1 then 'returning' else 'new' end as customer_type
from raw_customers c left join a on c.id = a.customer_id
"""

PAID_FLAG_BACKFILL_SQL = f"""
select *, coalesce(order_total_cents > 0, false) as is_paid from ({STG_ORDERS_SQL})
"""

MONEY_IDENTITY_CHECK_SQL = f"""
select * from ({STG_ORDERS_SQL}) where not (order_total - tax_paid = subtotal)
"""
