"""Reconciliation of a new table against a legacy one, and whole-table parity.

All comparisons run as one join or one grouped union over both sides; money is
compared in exact decimals so a one-cent gap is never lost to doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import differs

def reconcile_rows(
    legacy: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    measure: str = "net_revenue_usd",
    count: str = "transaction_count",
) -> DataFrame:
    """Pair legacy and new rows on ``keys``.

    Returns ``source`` (in_legacy_only, in_new_only or in_both), the keys,
    both measures, ``revenue_diff`` = legacy minus new (NULL unless paired),
    and both counts, shown but not compared. A key repeated on one side pairs
    once per repeat.

    The pairing is a left outer join from the legacy side plus an anti join
    for new rows without a partner, rather than one full outer join, so
    adaptive execution can split a key that holds a large share of the rows.
    """
    l = legacy.select(
        *keys,
        F.col(measure).alias("legacy_net_revenue_usd"),
        F.col(count).alias("legacy_count"),
    )
    n = new.select(
        *keys,
        F.col(measure).alias("new_net_revenue_usd"),
        F.col(count).alias("new_count"),
        F.lit(True).alias("_in_new"),
    )
    from_legacy = l.join(n, list(keys), "left").select(
        F.when(F.col("_in_new").isNotNull(), "in_both").otherwise("in_legacy_only").alias("source"),
        *keys,
        "legacy_net_revenue_usd",
        "new_net_revenue_usd",
        "legacy_count",
        "new_count",
    )
    new_only = n.join(l.select(*keys).distinct(), list(keys), "left_anti").select(
        F.lit("in_new_only").alias("source"),
        *keys,
        F.lit(None).cast(l.schema["legacy_net_revenue_usd"].dataType).alias("legacy_net_revenue_usd"),
        "new_net_revenue_usd",
        F.lit(None).cast(l.schema["legacy_count"].dataType).alias("legacy_count"),
        "new_count",
    )
    paired = from_legacy.unionByName(new_only)
    return paired.select(
        "source",
        *keys,
        "legacy_net_revenue_usd",
        "new_net_revenue_usd",
        (F.col("legacy_net_revenue_usd") - F.col("new_net_revenue_usd")).alias("revenue_diff"),
        "legacy_count",
        "new_count",
    )


def reconcile_summary(rows: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Exactly four ``(match_status, row_count)`` rows, even for empty input:
    legacy only, new only, both, and paired rows whose measures differ by
    more than ``tolerance`` (a subset of both)."""
    s = F.col("source")
    counts = rows.agg(
        F.count_if(s == "in_legacy_only").alias("a"),
        F.count_if(s == "in_new_only").alias("b"),
        F.count_if(s == "in_both").alias("c"),
        F.count_if(
            (s == "in_both")
            & differs("legacy_net_revenue_usd", "new_net_revenue_usd", tolerance)
        ).alias("d"),
    )
    return counts.selectExpr(
        "stack(4, 'in_legacy_only', a, 'in_new_only', b, 'in_both', c, "
        "'value_discrepancies', d) as (match_status, row_count)"
    ).select("match_status", F.col("row_count").cast("bigint"))


def reconcile_by(rows: DataFrame, by: str, tolerance: str = "0.01") -> DataFrame:
    """The four reconciliation counts per value of ``by`` (for example the
    revenue date), to show where the two systems drift apart."""
    s = F.col("source")
    return rows.groupBy(by).agg(
        F.count_if(s == "in_legacy_only").alias("in_legacy_only"),
        F.count_if(s == "in_new_only").alias("in_new_only"),
        F.count_if(s == "in_both").alias("in_both"),
        F.count_if(
            (s == "in_both")
            & differs("legacy_net_revenue_usd", "new_net_revenue_usd", tolerance)
        ).alias("value_discrepancies"),
    )


def group_digests(df: DataFrame, by: str) -> DataFrame:
    """Row count and an order-independent digest of 128 bits for each value of ``by``.

    Spark's hash skips NULL, so each column's NULL flag is hashed too.
    """
    row = [*(F.col(c) for c in df.columns), *(F.col(c).isNull() for c in df.columns)]
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*row).cast("decimal(38,0)")).alias("total"),
        F.bit_xor(F.xxhash64(F.lit(1), *row)).alias("parity"))


def compare_relations(a: DataFrame, b: DataFrame, by: str | None = None) -> DataFrame:
    """Whole-row parity of two tables with the same columns.

    A row occurring m times in ``a`` and n times in ``b`` (NULL equal to NULL)
    adds min(m, n) to ``in_both`` and the rest to its own side. Exactly three
    ``(relation_status, row_count)`` rows.

    With ``by``, for example a date, both tables are first reduced to one
    digest for each of its values. Only rows of values whose digests differ are
    then compared one by one; store tables that are costly to compute before.
    """
    if by is None:
        return _compare_rows(a, b)
    ours, theirs = group_digests(a, by), group_digests(b.select(*a.columns), by)
    digest = F.struct("rows", "total", "parity")
    groups = ours.select(F.col(by), digest.alias("digest"), F.lit(1).alias("side")).union(
        theirs.select(F.col(by), digest, F.lit(2))
    ).groupBy(by).agg(
        F.count(F.lit(1)).alias("sides"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    same = (F.col("sides") == 2) & (F.col("least") == F.col("most"))
    equal = groups.agg(F.coalesce(F.sum(F.when(same, F.col("least.rows"))), F.lit(0)).alias("equal_rows"))
    other = groups.where(~same).select(F.col(by).alias("_other"))
    found = _compare_rows(*(
        side.join(other, F.equal_null(side[by], "_other"), "left_semi") for side in (a, b.select(*a.columns))))
    add = F.when(F.col("relation_status") == "in_both", F.col("equal_rows")).otherwise(0)
    return found.join(F.broadcast(equal)).select(  # one row
        "relation_status", (F.col("row_count") + add).cast("bigint").alias("row_count"))


def _compare_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    grouped = tagged.groupBy(*cols).agg(F.sum("_a").alias("m"), F.sum("_b").alias("n"))
    both = F.least("m", "n")
    totals = grouped.agg(
        F.coalesce(F.sum(both), F.lit(0)).alias("x"),
        F.coalesce(F.sum(F.col("m") - both), F.lit(0)).alias("y"),
        F.coalesce(F.sum(F.col("n") - both), F.lit(0)).alias("z"),
    )
    return totals.selectExpr(
        "stack(3, 'in_both', x, 'only_in_a', y, 'only_in_b', z) as (relation_status, row_count)"
    ).select("relation_status", F.col("row_count").cast("bigint"))


def row_count_parity(incremental: DataFrame, rebuilt: DataFrame, by: str) -> DataFrame:
    """Rows per ``by`` value on each side, 0 where a side has none; a NULL
    value forms its own row."""
    tagged = incremental.select(F.col(by), F.lit(1).alias("_i"), F.lit(0).alias("_r")).unionByName(
        rebuilt.select(F.col(by), F.lit(0).alias("_i"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(by).agg(
        F.sum("_i").cast("bigint").alias("incremental_rows"),
        F.sum("_r").cast("bigint").alias("rebuilt_rows"),
    )
