"""Data checks on the raw sources and source freshness.

Each check returns its failing rows (empty means pass), so it can be stored,
counted or shown as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martforge.operators.quality import accepted_values, freshness, not_null, relationships, unique
from martforge.sources.tables import Sources

SEGMENTS = ("premium", "standard", "trial")
FRESHNESS_NOW = dt.datetime(2026, 10, 1)
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 24


def run_orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows whose customer is missing."""
    return not_null(Sources(spark, source_dir).raw_orders, "customer")


def run_repeated_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids occurring in more than one raw row, with their counts."""
    return unique(Sources(spark, source_dir).raw_transactions, "transaction_id")


def run_unknown_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment values outside premium, standard and trial (exact match)."""
    return accepted_values(Sources(spark, source_dir).raw_customer_segments, "segment", SEGMENTS)


def run_items_without_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items whose order id matches no loaded order."""
    src = Sources(spark, source_dir)
    return relationships(src.raw_order_items, "order_id", src.raw_orders, "id")


def source_freshness(spark: SparkSession, source_dir: str, now: dt.datetime) -> DataFrame:
    """Age of each loaded source's newest row against the warn and error limits."""
    src = Sources(spark, source_dir)
    checks = [
        freshness(src.raw_orders, "raw_orders", "loaded_at", now, WARN_AFTER_HOURS, ERROR_AFTER_HOURS),
        freshness(src.raw_subscription_extracts, "raw_subscription_extracts", "loaded_at", now,
                  WARN_AFTER_HOURS, ERROR_AFTER_HOURS),
        freshness(src.raw_transactions, "raw_transactions", "updated_at", now,
                  WARN_AFTER_HOURS, ERROR_AFTER_HOURS),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def run_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_freshness(spark, source_dir, FRESHNESS_NOW)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

ORDERS_WITHOUT_CUSTOMER_SQL = "select * from raw_orders where customer is null"

REPEATED_TRANSACTION_IDS_SQL = """
select transaction_id as unique_field, cast(count(*) as bigint) as n_records
from raw_transactions where transaction_id is not null
group by transaction_id having count(*) > 1
"""

UNKNOWN_SEGMENTS_SQL = """
select distinct segment as value_field from raw_customer_segments
where segment is not null and segment not in ('premium', 'standard', 'trial')
"""

ITEMS_WITHOUT_ORDER_SQL = """
select i.order_id as from_field from raw_order_items i
where i.order_id is not null and not exists (select 1 from raw_orders o where o.id = i.order_id)
"""


def _freshness_sql(table: str, column: str) -> str:
    age = f"(epoch_us(timestamp '2026-10-01 00:00:00') - epoch_us(max({column}))) // 1000000"
    return f"""
select '{table}' as source_name, max({column}) as max_loaded_at,
       cast({age} as bigint) as age_seconds,
       case when max({column}) is null then 'error'
            when {age} > 86400 then 'error'
            when {age} > 43200 then 'warn'
            else 'pass' end as status
from {table}
"""


SOURCE_FRESHNESS_SQL = " union all ".join([
    _freshness_sql("raw_orders", "loaded_at"),
    _freshness_sql("raw_subscription_extracts", "loaded_at"),
    _freshness_sql("raw_transactions", "updated_at"),
])
