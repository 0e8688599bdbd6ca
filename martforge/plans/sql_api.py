"""Jobs that use the library's functions from Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.functions.sql import call_column_check, register_column_check, register_functions
from martforge.sources.tables import Sources

PAYMENT_METHODS = ("credit_card", "debit_card", "bank_transfer", "gift_card")


def run_order_totals_in_dollars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register ``cents_to_dollars`` and apply it to every raw order row in SQL."""
    register_functions(spark)
    Sources(spark, source_dir).raw_orders.createOrReplaceTempView("raw_orders")
    return spark.sql(
        "SELECT id, loaded_at, cents_to_dollars(order_total) AS order_total_usd FROM raw_orders"
    )


def run_payment_method_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register an accepted-values check on raw order payment methods and call
    it from SQL with the four accepted methods."""
    Sources(spark, source_dir).raw_orders.createOrReplaceTempView("raw_orders")
    register_column_check(spark, "payment_method_check", "raw_orders", "payment_method")
    return call_column_check(spark, "payment_method_check", PAYMENT_METHODS)


ORDER_TOTALS_IN_DOLLARS_SQL = """
select id, loaded_at, cast(cast(order_total as decimal(18,0)) * 0.01 as decimal(16,2)) as order_total_usd
from raw_orders
"""

PAYMENT_METHOD_CHECK_SQL = """
select distinct payment_method as value_field from raw_orders
where payment_method is not null
  and payment_method not in ('credit_card', 'debit_card', 'bank_transfer', 'gift_card')
"""
