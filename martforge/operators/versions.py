"""Current version of each key in an append log of row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep, per key, the row that sorts last on ``order_by`` (all descending).

    Rows still tied are broken by the remaining columns so the choice is
    deterministic; exact copies therefore count once. The plan is one shuffle
    on the key; Spark pushes a per-partition top-1 below that shuffle, so only
    candidate rows cross the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordering = [F.col(c).desc_nulls_last() for c in order_by] + [
        F.col(c).asc_nulls_first() for c in rest
    ]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def _needed(df: DataFrame, keep: Sequence[str] | None, always: Sequence[str]) -> DataFrame:
    if keep is None:
        return df
    wanted = set(keep) | set(always)
    return df.select(*[c for c in df.columns if c in wanted])


def current_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every order: newest ``updated_at``, then newest
    ``loaded_at``; remaining ties (the same version loaded twice) count once.

    With ``columns``, only those raw columns are read and ties are broken on
    them, so Parquet column pruning still applies.
    """
    order = ["updated_at", "loaded_at"]
    return latest_version(_needed(raw_orders, columns, ["id", *order]), "id", order)


def current_transactions(
    raw_transactions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Latest version of every transaction by ``updated_at``; ties count once."""
    keep = _needed(raw_transactions, columns, ["transaction_id", "updated_at"])
    return latest_version(keep, "transaction_id", ["updated_at"])


def current_versions_sql(
    table: str, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> str:
    """The same choice in SQL (DuckDB): ``columns`` are the table's columns
    in order; the newest ``order_by`` wins, ties go to the first row by the
    other columns with NULL first."""
    rest = [c for c in columns if c != key and c not in order_by]
    ordering = [f"{c} desc" for c in order_by] + [f"{c} asc nulls first" for c in rest]
    return (
        f"select {', '.join(columns)} from {table} qualify row_number() over "
        f"(partition by {key} order by {', '.join(ordering)}) = 1"
    )
