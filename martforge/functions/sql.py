"""Expose the library's expressions to Spark SQL users.

Functions are registered as SQL functions whose body is a Spark SQL
expression, so calls are inlined into the plan like any built-in: no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def register_functions(spark: SparkSession) -> None:
    """Register ``cents_to_dollars(cents)``: exact dollars as decimal(16,2)."""
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION cents_to_dollars(cents BIGINT)
        RETURNS DECIMAL(16,2)
        RETURN CAST(CAST(cents AS DECIMAL(20,0)) / 100 AS DECIMAL(16,2))
        """
    )


def register_column_check(
    spark: SparkSession, name: str, view: str, column: str
) -> None:
    """Register SQL table function ``name(accepted ARRAY<STRING>)`` that returns
    the distinct non-NULL values of ``view.column`` outside ``accepted``.

    Spark SQL functions cannot take a table as an argument, so each check is
    bound to the column it tests when it is registered; the accepted list
    stays a call-time parameter::

        SELECT * FROM payment_method_check(array('credit_card', 'gift_card'))

    The body is a plain query, so Spark plans it like any other: one scan with
    a partial distinct before the shuffle.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(accepted ARRAY<STRING>)
        RETURNS TABLE (value_field STRING)
        RETURN SELECT DISTINCT {column} AS value_field
               FROM {view}
               WHERE {column} IS NOT NULL AND NOT array_contains(accepted, {column})
        """
    )


def call_column_check(spark: SparkSession, name: str, accepted: Sequence[str]) -> DataFrame:
    args = ", ".join("'" + v.replace("'", "''") + "'" for v in accepted)
    return spark.sql(f"SELECT value_field FROM {name}(array({args}))")
