"""Subscription domain: the incrementally maintained daily customer-order
fact, its full-refresh twin and the tools that keep the two honest.

The fact has one row per (customer, order date) with a surrogate key. Its files
are clustered by customer and sorted by date, so the lookback skips older rows.
Each run stores the fact together with the loads that it holds and their row
counts. So rerunning a load is a no-op, a failed run changes nothing, and rows
that arrive late in an old load are noticed. A run also stores which rows it
changed, with their old and new values, for tables that build on the fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import cents_to_dollars, normalize, ntz, to_day
from martforge.operators.contracts import Contract, conform
from martforge.operators.history import (
    HISTORY_COLUMNS,
    apply_extracts,
    as_of,
    current_rows,
    last_versions,
    stage_extract_rows,
)
from martforge.operators.incremental import (
    FACT_COLUMNS,
    DuplicateBatchKey,
    append_new_columns,
    daily_customer_orders,
    delete_insert,
    merge_upsert,
    reject_conflicting_versions,
    replace_range,
    replay_loads,
)
from martforge.operators.quality import ChecksFailed
from martforge.operators.reconcile import compare_relations, row_count_parity
from martforge.operators.versions import current_orders, current_versions_sql
from martforge.session import new_work_dir
from martforge.sources.runs import TableRuns
from martforge.sources.sinks import clustered_write, publish_table, replace_table
from martforge.sources.tables import RAW_SCHEMAS, Sources

REPLACE_RANGE_START = dt.date(2026, 3, 1)
REPLACE_RANGE_END = dt.date(2026, 4, 1)
APPEND_SPLIT_DATE = dt.date(2026, 1, 1)
FACT = "fct_daily_customer_orders"
FACT_CHANGES = "fct_daily_customer_orders_changes"
FACT_SCHEMA = (
    "customer_order_key string, customer_id string, order_date date, total_orders bigint, "
    "total_revenue_usd decimal(38,6), last_updated_at timestamp_ntz"
)

STAGED_ORDERS = Contract("stg_orders", (
    ("order_id", "string"), ("customer_id", "string"), ("order_date", "date"), ("order_status", "string"),
    ("gross_amount_usd", "decimal(28,6)"), ("updated_at", "timestamp_ntz")))
STAGED_CUSTOMERS = Contract("stg_customers", (
    ("customer_id", "string"), ("customer_name", "string"), ("email", "string"), ("subscription_status", "string"),
    ("updated_at", "timestamp_ntz")))

# ---------------------------------------------------------------------------
# Staging


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Current order versions with declared types; status kept as given."""
    orders = current_orders(raw_orders).withColumnsRenamed(
        {"id": "order_id", "customer": "customer_id", "ordered_at": "order_date", "status": "order_status"})
    return conform(orders.withColumn("gross_amount_usd", cents_to_dollars("order_total", 28, 6)), STAGED_ORDERS)


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Every loaded order row, typed, with its load time (input to replays)."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        to_day("ordered_at").alias("order_date"),
        cents_to_dollars("order_total", 28, 6).alias("gross_amount_usd"),
        "updated_at",
        "loaded_at",
        # same choice among same-time copies as the current-version staging
        F.struct(*(c for c in raw_orders.columns if c not in ("id", "updated_at", "loaded_at"))).alias("tie_break"),
    )


def stg_customers(raw_extracts: DataFrame) -> DataFrame:
    """Rows of the newest monthly extract, values unchanged."""
    newest = raw_extracts.agg(F.max("loaded_at").alias("_newest"))
    latest = raw_extracts.join(
        F.broadcast(newest), raw_extracts["loaded_at"] == newest["_newest"], "inner"
    )
    return conform(latest.withColumnsRenamed({"id": "customer_id", "name": "customer_name"}), STAGED_CUSTOMERS)


def full_refresh(raw_orders: DataFrame) -> DataFrame:
    """The daily fact rebuilt from the latest version of every order."""
    return daily_customer_orders(stg_orders(raw_orders))


# ---------------------------------------------------------------------------
# The maintained fact


def _fact_columns(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in FACT_COLUMNS]
    return df.select(*FACT_COLUMNS, *extra)


class LateRows(ValueError):
    """Rows arrived in a load that is already part of a table built load by load."""


def load_counts(rows: DataFrame) -> dict[str, int]:
    """Rows of each load; there is one load a day, so this is a short list."""
    return {str(r["loaded_at"]): r["count"] for r in rows.groupBy("loaded_at").count().collect()}


def changed_loads(counts: dict[str, int], applied: dict[str, int]) -> list[str]:
    """Loads that are new or hold other rows than when they were applied."""
    return sorted(load for load, count in counts.items() if applied.get(load) != count)


def _reject_late_rows(changed: list[str], applied: dict[str, int], what: str) -> None:
    newest = max(applied, default="")
    late = [load for load in changed if load <= newest]
    if late:
        raise LateRows(f"{what} is built load by load and cannot take late rows of {', '.join(late)}; "
                       "rebuild it from all loads")


def read_fact(spark: SparkSession, state_dir: str) -> DataFrame | None:
    fact = TableRuns(spark, state_dir).read(FACT)
    return None if fact is None else _fact_columns(fact)


def check_fact(fact: DataFrame) -> None:
    """Every row of the fact has a key of its own; raises before the run counts."""
    wrong = fact.groupBy("customer_order_key").count().where("count > 1 or customer_order_key is null")
    if not wrong.isEmpty():
        raise ChecksFailed(f"{FACT}: {wrong.count()} keys are NULL or repeated")


def fact_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows whose totals differ, with their old and new values; none for the first fact."""
    def totals(fact: DataFrame, prefix: str) -> DataFrame:
        return fact.select(
            "customer_order_key", F.col("customer_id").alias(f"{prefix}_customer"),
            F.col("total_orders").alias(f"{prefix}_orders"), F.col("total_revenue_usd").alias(f"{prefix}_revenue"))

    both = totals(new if old is None else old, "old").join(totals(new, "new"), "customer_order_key", "full")
    same = F.equal_null("old_orders", "new_orders") & F.equal_null("old_revenue", "new_revenue")
    return both.where(F.lit(False) if old is None else ~same).select(
        "customer_order_key", F.coalesce("old_customer", "new_customer").alias("customer_id"),
        "old_orders", "new_orders", "old_revenue", "new_revenue")


def _store_fact(runs: TableRuns, rows: DataFrame, changes: DataFrame, loads: Mapping[str, int]) -> DataFrame:
    """Write the fact and its changes, check what was written and complete the run."""
    check_fact(runs.write(FACT, _fact_columns(rows).repartition("customer_id").sortWithinPartitions(
        "order_date", "customer_id")))
    runs.write(FACT_CHANGES, changes)
    runs.finish(loads)
    return runs.read(FACT)


def maintain_daily_fact(
    spark: SparkSession, raw_orders: DataFrame, state_dir: str, lookback_days: int = 3,
    more: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply every load in ``raw_orders`` not yet applied to the stored fact.

    ``raw_orders`` is the order log as loaded so far. The first run builds the
    whole fact. Later runs replace the rows whose keys the new loads touch; all
    other rows, stale ones of orders that moved days included, stay.
    Loads already applied are skipped, so rerunning changes nothing; an
    applied load that has gained rows raises ``LateRows``.

    ``more`` adds columns to the fact: names with aggregates over staged order
    columns. Rows that no later run replaces keep NULL in them.
    """
    runs = TableRuns(spark, state_dir)
    counts, applied = load_counts(raw_orders), runs.included()
    changed = changed_loads(counts, applied)
    _reject_late_rows(changed, applied, FACT)
    prior = runs.read(FACT)
    if not changed and (prior is not None or not counts):
        return prior
    pending = [dt.datetime.fromisoformat(load) for load in changed]
    replay = replay_loads(order_versions(raw_orders), prior if applied else None, pending, lookback_days, more)
    rows, replaced = replay.replaced, None
    if applied:
        rows = delete_insert(prior, replay.replaced, "customer_order_key")
        replaced = prior.join(replay.replaced, "customer_order_key", "left_semi")
    fact = _store_fact(runs, rows, fact_changes(replaced, replay.replaced), applied | counts)
    replay.release()
    return fact


def refresh_daily_fact(spark: SparkSession, raw_orders: DataFrame, state_dir: str) -> DataFrame:
    """Replace the stored fact by a full rebuild; later runs go on from there."""
    runs = TableRuns(spark, state_dir)
    rebuilt = full_refresh(raw_orders)
    return _store_fact(runs, rebuilt, fact_changes(runs.read(FACT), rebuilt), load_counts(raw_orders))


TOTALS = "customer_totals"
TOTALS_SCHEMA = "customer_id string, count_lifetime_orders bigint, lifetime_spend_usd decimal(38,6)"


def maintain_customer_totals(spark: SparkSession, raw_orders: DataFrame, state_dir: str) -> DataFrame:
    """Lifetime order count and spend per customer, kept current with the daily fact.

    The totals remember the last run of the fact that they include and take
    over the changes of the runs since: a replaced row leaves with its old
    values and enters with its new ones. Customers without changes keep their
    row. A run that stops in between is made up for by the next one.
    """
    maintain_daily_fact(spark, raw_orders, f"{state_dir}/fact")
    fact, totals = TableRuns(spark, f"{state_dir}/fact"), TableRuns(spark, f"{state_dir}/totals")
    if fact.newest is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    seen = max(totals.included(), default=None)
    if seen != fact.newest:
        def side(rows: DataFrame, orders: str, revenue: str, sign: int) -> DataFrame:
            return rows.where(F.col(orders).isNotNull()).select(
                "customer_id", (sign * F.col(orders)).alias("orders"),
                (sign * F.coalesce(revenue, F.lit(0))).cast("decimal(38,6)").alias("spend"),
                F.when(F.col(revenue).isNotNull(), sign).otherwise(0).cast("long").alias("amounts"))

        if seen is None:
            change = side(fact.read(FACT), "total_orders", "total_revenue_usd", 1)
        else:
            rows = fact.read_parts(FACT_CHANGES, after=seen)
            change = side(rows, "new_orders", "new_revenue", 1).union(side(rows, "old_orders", "old_revenue", -1))
        known = totals.read(TOTALS)
        kept = None
        if known is not None:
            touched = change.select(F.col("customer_id").alias("changed_id")).distinct()
            same = F.equal_null("customer_id", "changed_id")
            kept = known.join(touched, same, "left_anti")
            change = change.unionByName(known.join(touched, same, "left_semi"))
        updated = change.groupBy("customer_id").agg(
            F.sum("orders").alias("orders"), F.sum("spend").cast("decimal(38,6)").alias("spend"),
            F.sum("amounts").alias("amounts")).where("orders != 0")
        totals.write(TOTALS, updated if kept is None else updated.unionByName(kept))
        totals.finish({fact.newest: 1})
    columns = [c.split(" ")[0] for c in TOTALS_SCHEMA.split(", ")]
    return totals.read(TOTALS).select(
        "customer_id", "orders", F.when(F.col("amounts") > 0, F.col("spend"))).toDF(*columns)


def run_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the fact and the customers' lifetime totals from every load."""
    return maintain_customer_totals(
        spark, Sources(spark, source_dir).raw_orders, new_work_dir(spark, "customer-totals"))


def replace_days(
    spark: SparkSession,
    state_dir: str,
    rebuilt: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Recompute whole days ``[start, end)`` of the fact stored below ``state_dir``.

    Days that the rebuild leaves without rows end empty; rows of other days,
    stale ones included, do not change.
    """
    runs = TableRuns(spark, state_dir)
    prior = runs.read(FACT)
    rows = replace_range(prior, rebuilt, "order_date", start, end)
    return _store_fact(runs, rows, fact_changes(prior, rows), runs.included())


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def run_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_orders(Sources(spark, source_dir).raw_orders)


def run_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_customers(Sources(spark, source_dir).raw_subscription_extracts)


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh run: rebuild the whole fact table and return it."""
    return refresh_daily_fact(spark, Sources(spark, source_dir).raw_orders, new_work_dir(spark, "subs-full-refresh"))


def run_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every load of the order log to a fresh fact; returns the fact."""
    state = new_work_dir(spark, "subs-incremental")
    return maintain_daily_fact(spark, Sources(spark, source_dir).raw_orders, state)


def run_replace_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the fact, then recompute March 2026 from current orders."""
    raw = Sources(spark, source_dir).raw_orders
    state = new_work_dir(spark, "subs-replace-range")
    maintain_daily_fact(spark, raw, state)
    return replace_days(spark, state, full_refresh(raw), REPLACE_RANGE_START, REPLACE_RANGE_END)


def completed_per_day(raw_orders: DataFrame) -> DataFrame:
    """Completed current orders per customer-day (status trimmed, lower-cased)."""
    orders = stg_orders(raw_orders)
    return orders.groupBy("customer_id", "order_date").agg(
        F.count_if(normalize("order_status") == "completed").alias("completed_orders")
    )


def run_append_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact before 2026, then append a 2026 batch that carries a new
    ``completed_orders`` column; old rows get NULL in it."""
    raw = Sources(spark, source_dir).raw_orders
    path = f"{new_work_dir(spark, 'subs-append')}/fct_daily_customer_orders"
    rebuilt = publish_table(full_refresh(raw), f"{path}__rebuilt")
    target = publish_table(rebuilt.where(F.col("order_date") < F.lit(APPEND_SPLIT_DATE)), path)
    counts = completed_per_day(raw).select(
        F.col("customer_id").alias("_c"), F.col("order_date").alias("_d"), "completed_orders"
    )
    batch_days = rebuilt.where(F.col("order_date") >= F.lit(APPEND_SPLIT_DATE))
    batch = batch_days.join(
        counts,
        batch_days["customer_id"].eqNullSafe(counts["_c"]) & (batch_days["order_date"] == counts["_d"]),
        "left",
    ).drop("_c", "_d")
    return replace_table(append_new_columns(target, batch, "customer_order_key"), path)


def run_compare_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row parity of the maintained fact with a full rebuild."""
    raw = Sources(spark, source_dir).raw_orders
    work = new_work_dir(spark, "subs-compare")
    incremental = maintain_daily_fact(spark, raw, f"{work}/maintained")
    return compare_relations(incremental, publish_table(full_refresh(raw), f"{work}/rebuilt"), by="order_date")


def run_incremental_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day of the maintained fact against a full rebuild."""
    raw = Sources(spark, source_dir).raw_orders
    incremental = maintain_daily_fact(spark, raw, new_work_dir(spark, "subs-parity"))
    return row_count_parity(incremental, full_refresh(raw), "order_date")


def run_clustered_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rebuilt fact bucketed by customer and sorted by order date."""
    work = new_work_dir(spark, "subs-clustered")
    name = "fct_daily_customer_orders_" + work.rsplit("-", 1)[-1]
    table = clustered_write(
        full_refresh(Sources(spark, source_dir).raw_orders), name, f"{work}/{name}",
        cluster_by="customer_id", sort_by="order_date", buckets=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return table.select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Current-orders table maintained by upsert


CURRENT_ORDERS = "current_orders"


def normalized_order_rows(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(
        *[normalize(c).alias(c) if c in ("status", "payment_method") else F.col(c)
          for c in raw_orders.columns]
    )


def merge_latest_versions(
    spark: SparkSession, raw_orders: DataFrame, state_dir: str
) -> DataFrame:
    """Upsert every load not yet merged into the stored current-orders table.

    Status and payment method are normalised first, so copies that differ
    only in spelling collapse. A load that still holds two different newest
    rows for one id is rejected: the loads before it are merged, all such ids
    are stored and the error says where. A load that has gained rows since it
    was merged is merged again, which is safe because only newer versions
    replace older ones.
    """
    runs = TableRuns(spark, state_dir)
    counts, applied = load_counts(raw_orders), runs.included()
    changed = changed_loads(counts, applied)
    target = runs.read(CURRENT_ORDERS)
    if not changed and target is not None:
        return target
    batch = normalized_order_rows(raw_orders).where(
        F.col("loaded_at").isin([ntz(dt.datetime.fromisoformat(load)) for load in changed]))
    conflicts = runs.write("conflicts", reject_conflicting_versions(
        batch, "id", "updated_at", "loaded_at", [F.col(c) for c in batch.columns]))
    rejected = conflicts.agg(F.min("loaded_at")).first()[0]
    if rejected is not None:
        batch = batch.where(F.col("loaded_at") < ntz(rejected))
        changed = [load for load in changed if load < str(rejected)]
    if changed or rejected is None:
        runs.write(CURRENT_ORDERS, merge_upsert(target, batch, "id", "updated_at", "loaded_at"))
        runs.finish(applied | {load: counts[load] for load in changed})
    if rejected is not None:
        raise DuplicateBatchKey(
            f"the load of {rejected} has two newest rows for one id; the loads before it are merged, and "
            f"all {conflicts.count()} such ids are listed in {conflicts.inputFiles()[0].rsplit('/', 1)[0]}")
    return runs.read(CURRENT_ORDERS)


def run_latest_version_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_latest_versions(
        spark, Sources(spark, source_dir).raw_orders, new_work_dir(spark, "orders-merge")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

CURRENT_ORDERS_SQL = current_versions_sql(
    "raw_orders", "id", ["updated_at", "loaded_at"],
    [c.split(" ")[0] for c in RAW_SCHEMAS["raw_orders"].split(", ")],
)

STG_ORDERS_SQL = f"""
select id as order_id, customer as customer_id, cast(ordered_at as date) as order_date,
       status as order_status,
       cast(cast(order_total as decimal(18,0)) * 0.01 as decimal(28,6)) as gross_amount_usd,
       updated_at
from ({CURRENT_ORDERS_SQL})
"""

STG_CUSTOMERS_SQL = """
select id as customer_id, name as customer_name, email, subscription_status, updated_at
from raw_subscription_extracts
where loaded_at = (select max(loaded_at) from raw_subscription_extracts)
"""

FULL_REFRESH_SQL = f"""
select md5(coalesce(customer_id, '_null_') || '-' || strftime(order_date, '%Y-%m-%d'))
           as customer_order_key,
       customer_id, order_date, cast(count(distinct order_id) as bigint) as total_orders,
       cast(sum(gross_amount_usd) as decimal(38,6)) as total_revenue_usd,
       max(updated_at) as last_updated_at
from ({STG_ORDERS_SQL})
group by customer_id, order_date
"""

FACT_BEFORE_2026_SQL = f"select * from ({FULL_REFRESH_SQL}) where order_date < date '2026-01-01'"

APPEND_COLUMNS_SQL = f"""
with f as ({FULL_REFRESH_SQL}),
     c as (select customer_id, order_date,
                  cast(count(*) filter (where lower(trim(order_status)) = 'completed') as bigint)
                      as completed_orders
           from ({STG_ORDERS_SQL}) group by customer_id, order_date)
select f.*, cast(null as bigint) as completed_orders from f where f.order_date < date '2026-01-01'
union all
select f.*, c.completed_orders from f
left join c on f.customer_id is not distinct from c.customer_id and f.order_date = c.order_date
where f.order_date >= date '2026-01-01'
"""

LATEST_VERSION_MERGE_SQL = """
select id, customer, store_id, ordered_at, subtotal, tax_paid, order_total,
       lower(trim(status)) as status, lower(trim(payment_method)) as payment_method,
       updated_at, loaded_at
from raw_orders
qualify row_number() over (partition by id order by updated_at desc, loaded_at desc) = 1
"""


# ---------------------------------------------------------------------------
# Type 2 history of subscribing customers

HISTORY = "snap_customers"
LAST_VERSIONS, EARLIER_VERSIONS = "snap_customers_last", "snap_customers_earlier"
SNAPSHOT_AS_OF = dt.datetime(2026, 1, 15)
HISTORY_SCHEMA = (
    "customer_id string, customer_name string, email string, subscription_status string, "
    "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def maintain_snapshot(
    spark: SparkSession, raw_extracts: DataFrame, state_dir: str, strategy: str = "timestamp"
) -> DataFrame:
    """Apply every extract not yet applied to the stored history.

    Extracts are applied in ``loaded_at`` order. The applied extracts are
    stored with the history, so rerunning one changes nothing; one that has
    gained rows since raises ``LateRows``.

    Every customer's last version lies in a table of its own, which is all that
    a run reads and writes anew. Versions with a later one after them never
    change again; a run adds the new ones as a part.
    """
    runs = TableRuns(spark, state_dir)
    counts, applied = load_counts(raw_extracts), runs.included()
    changed = changed_loads(counts, applied)
    _reject_late_rows(changed, applied, HISTORY)
    if not changed:
        return _read_history(runs)
    if applied:
        raw_extracts = raw_extracts.where(F.col("loaded_at") > ntz(dt.datetime.fromisoformat(max(applied))))
    updated = apply_extracts(stage_extract_rows(raw_extracts), runs.read(LAST_VERSIONS), strategy).persist(
        StorageLevel.MEMORY_AND_DISK)
    check_history(updated)
    last, earlier = last_versions(updated)
    runs.write(LAST_VERSIONS, last)
    runs.write(EARLIER_VERSIONS, earlier)
    runs.finish(applied | counts)
    updated.unpersist()
    return _read_history(runs)


def _read_history(runs: TableRuns) -> DataFrame | None:
    last = runs.read(LAST_VERSIONS)
    if last is None:
        return None
    return last.select(*HISTORY_COLUMNS).unionByName(runs.read_parts(EARLIER_VERSIONS).select(*HISTORY_COLUMNS))


def check_history(history: DataFrame) -> None:
    """A customer has one open version at most; raises before the run counts."""
    wrong = history.where("valid_to is null").groupBy("customer_id").count().where("count > 1")
    if not wrong.isEmpty():
        raise ChecksFailed(f"{HISTORY}: {wrong.count()} customers have more than one open version")


def read_history(spark: SparkSession, state_dir: str) -> DataFrame:
    history = _read_history(TableRuns(spark, state_dir))
    return history if history is not None else spark.createDataFrame([], HISTORY_SCHEMA)


def run_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history from all monthly extracts, by ``updated_at``."""
    return maintain_snapshot(
        spark, Sources(spark, source_dir).raw_subscription_extracts,
        new_work_dir(spark, "subs-snapshot"),
    )


def run_snapshot_check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history where a change in name, email or status opens a version."""
    return maintain_snapshot(
        spark, Sources(spark, source_dir).raw_subscription_extracts,
        new_work_dir(spark, "subs-snapshot-check"), strategy="check",
    )


def run_snapshot_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_rows(run_snapshot(spark, source_dir))


def run_snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return as_of(run_snapshot(spark, source_dir), SNAPSHOT_AS_OF)
