"""Incremental maintenance of keyed tables: lookback loads, delete-insert,
merge, range replacement, schema growth and column backfill.

The central piece is ``replay_loads``. An incremental fact is defined load by
load: each load's source is every row version loaded so far, reduced to the
current version per id; a lookback cutoff taken from the fact's newest date
limits which orders are re-aggregated; the aggregated keys replace their old
rows and every other row stays (so an order that moved days leaves a stale
row behind). Running that loop once per load costs one Spark job per load.
``replay_loads`` computes the same final table for any number of pending
loads in a single plan, using windows over each order's versions and a small
per-load table of cutoffs, so a catch-up or backfill costs the same as one
daily run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.columns import surrogate_key
from martforge.operators.versions import latest_version

# ---------------------------------------------------------------------------
# Simple building blocks


def lookback_cutoff(target: DataFrame | None, date_col: str, days: int) -> dt.date | None:
    """Newest ``date_col`` in the target minus ``days``; None for a first run.

    An existing but empty target gives 1970-01-01, so everything is loaded.
    Only this one date comes back to the driver; using it as a literal lets
    Parquet partition pruning skip older days.
    """
    if target is None:
        return None
    newest = target.agg(F.max(date_col)).first()[0]
    if newest is None:
        return dt.date(1970, 1, 1)
    return newest - dt.timedelta(days=days)


def apply_lookback(source: DataFrame, date_col: str, cutoff: dt.date | None) -> DataFrame:
    """Keep rows on or after the cutoff; no cutoff keeps everything."""
    if cutoff is None:
        return source
    return source.where(F.col(date_col) >= F.lit(cutoff))


def delete_insert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in the batch; all others stay.

    Columns new in the batch are added and are NULL in old rows; no column
    is dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def append_new_columns(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Delete-insert that grows the schema: the target's columns in order,
    then the batch's new ones (NULL in old rows)."""
    merged = delete_insert(target, batch, key)
    new_cols = [c for c in batch.columns if c not in target.columns]
    return merged.select(*target.columns, *new_cols)


class DuplicateBatchKey(ValueError):
    """A merge batch still holds two different rows for one key."""


def merge_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    version_col: str,
    load_col: str | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``.

    The batch may hold several loads (``load_col``); applying them together
    equals applying them one by one, because within a key the row with the
    newest ``version_col`` wins and a tie goes to the later load, which is
    exactly what the load-by-load rule (update when the batch row is newer or
    equal) produces. Matching target rows are replaced only by newer or equal
    versions; unmatched batch rows are inserted.
    """
    order = [version_col] + ([load_col] if load_col else [])
    newest = latest_version(batch, key, order)
    if target is None:
        return newest
    t = target.select(*newest.columns).withColumn("_from_target", F.lit(True))
    b = newest.withColumn("_from_target", F.lit(False))
    both = t.unionByName(b)
    # the batch row wins ties on the version (it arrives later)
    w = Window.partitionBy(key).orderBy(
        F.col(version_col).desc_nulls_last(), F.col("_from_target").asc()
    )
    return both.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_from_target")


def reject_conflicting_versions(
    batch: DataFrame, key: str, version_col: str, load_col: str, compare: Sequence[Column]
) -> DataFrame:
    """Keys whose newest version within one load is held by two rows that
    still differ on ``compare``; a merge refuses such a batch.

    The newest version per key and load is a map-side combined aggregate
    joined back to the rows, and distinct fingerprints are counted with a
    partial distinct, so a key with very many copies never lands whole on
    one task.
    """
    top = batch.groupBy(key, load_col).agg(F.max(version_col).alias("_top"))
    newest = batch.join(top, [key, load_col]).where(F.col(version_col) == F.col("_top"))
    fingerprint = F.md5(F.to_json(F.struct(*compare)))
    return (
        newest.groupBy(key, load_col)
        .agg(F.count_distinct(fingerprint).alias("versions"))
        .where("versions > 1")
    )


def backfill(df: DataFrame, column: str, value: Column) -> DataFrame:
    """Add ``column`` as nullable if missing, then fill every NULL with ``value``."""
    if column not in df.columns:
        df = df.withColumn(column, F.lit(None).cast(df.select(value.alias("_v")).schema[0].dataType))
    return df.withColumn(column, F.coalesce(F.col(column), value))


# ---------------------------------------------------------------------------
# Daily customer-order fact


def daily_customer_orders(orders: DataFrame, more: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per (customer, order date) from current order versions.

    ``orders`` has ``order_id, customer_id, order_date, gross_amount_usd,
    updated_at`` with one row per order id, so counting rows counts distinct
    orders. Revenue covers every status; NULL amounts are skipped.
    """
    per_day = orders.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross_amount_usd").cast("decimal(38,6)").alias("total_revenue_usd"),
        F.max("updated_at").alias("last_updated_at"),
        *(aggregate.alias(name) for name, aggregate in (more or {}).items()),
    )
    return per_day.select(
        surrogate_key("customer_id", "order_date").alias("customer_order_key"),
        "customer_id",
        "order_date",
        "total_orders",
        "total_revenue_usd",
        "last_updated_at",
        *(more or {}),
    )


_OPEN_END = 2**31 - 1

FACT_COLUMNS = (
    "customer_order_key", "customer_id", "order_date", "total_orders", "total_revenue_usd",
    "last_updated_at",
)


@dataclass
class Replay:
    replaced: DataFrame
    cached: list[DataFrame]

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def replay_loads(
    versions: DataFrame,
    prior_fact: DataFrame | None,
    pending: Sequence[dt.datetime],
    lookback_days: int = 3,
    more: Mapping[str, Column] | None = None,
) -> Replay:
    """Apply every pending load of an order log to the daily fact at once.

    ``versions`` holds staged order rows ``order_id, customer_id, order_date,
    gross_amount_usd, updated_at, loaded_at`` (and optionally ``tie_break``,
    which orders rows loaded twice with the same ``updated_at``) for every
    load so far (earlier loads are needed to know each order's current
    version). The ``pending`` loads are applied in ascending order; all others
    came before and are in ``prior_fact``, which is None when nothing has run
    (the first load then takes every order).
    ``more`` names further aggregates over columns of ``versions``.

    Returns a ``Replay`` with the rows that the pending loads replace (new or
    changed), so a caller can rewrite only the partitions they touch. These
    rows and the versions behind them are persisted while the caller writes;
    call ``release()`` afterwards.

    How it equals the load-by-load loop: load k's source holds, per order,
    the version current at k. A row loaded at k becomes current iff its
    ``updated_at`` is at least that of every earlier-loaded row of the order;
    it stays current until the next such row. The fact's newest date after
    load k is the newest date of any version that became current by k (older
    current versions never exceed it), which gives each load's cutoff c_k.
    Cutoffs never decrease, so a day d passes the filter of loads 1..K(d).
    A key (customer, day) therefore ends with the aggregate of the versions
    current at j*, the last load <= K(d) at which it had any order; a key
    with no such load keeps its prior row.
    """
    first_run = prior_fact is None
    prior_max = None
    if not first_run:
        prior_max = prior_fact.agg(F.max("order_date").alias("m")).first()["m"]
    if prior_max is not None:
        # Every key a pending load can touch lies on or after the first
        # cutoff, so only orders with a version there matter (with their
        # whole history, which decides which version is current).
        lower = prior_max - dt.timedelta(days=lookback_days)
        active = versions.where(F.col("order_date") >= F.lit(lower)).select("order_id").distinct()
        versions = versions.join(active, "order_id", "left_semi")

    # 1. Index the pending loads 1..n; everything already applied is load 0.
    # One row per load: the table is bounded by the load calendar, not by data.
    loads = versions.sparkSession.createDataFrame(
        [(load, k) for k, load in enumerate(sorted(pending), 1)], "loaded_at timestamp_ntz, k int")
    indexed = versions.join(F.broadcast(loads), "loaded_at", "left").withColumn(
        "k", F.coalesce(F.col("k"), F.lit(0))
    )

    # 2. Per order and load, the newest version (load 0 = state before the
    # batch). Spark keeps a per-partition top-1 before the shuffle, so many
    # copies of one order cost one row per map task.
    ties = [F.col("tie_break").asc_nulls_first()] if "tie_break" in versions.columns else []
    by_order_load = Window.partitionBy("order_id", "k").orderBy(
        F.col("updated_at").desc(), F.col("loaded_at").desc(), *ties,
        F.col("customer_id").asc_nulls_first(), F.col("order_date").asc_nulls_first(),
        F.col("gross_amount_usd").asc_nulls_first(),
    )
    per_load = indexed.withColumn("_r", F.row_number().over(by_order_load)).where("_r = 1")
    # 3. Versions that become current at their load, and until which load.
    by_order = Window.partitionBy("order_id").orderBy("k")
    earlier = by_order.rowsBetween(Window.unboundedPreceding, -1)
    effective = per_load.withColumn("_prev", F.max("updated_at").over(earlier)).where(
        F.col("_prev").isNull() | (F.col("updated_at") >= F.col("_prev"))
    )
    # a version still current after the last load is open-ended
    effective = (
        effective.withColumn("e", F.coalesce(F.lead("k").over(by_order), F.lit(_OPEN_END)))
        .withColumnRenamed("k", "s").drop("loaded_at", "tie_break", "_r", "_prev")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    # 4. Cutoff of each pending load from the fact's newest date before it.
    starts = (
        effective.where(F.col("s") >= 1)
        .groupBy("s")
        .agg(F.max("order_date").alias("start_max"))
    )
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    cut = loads.join(F.broadcast(starts), loads["k"] == starts["s"], "left").withColumn(
        "_m_before", F.max("start_max").over(upto)
    )
    m_before = F.col("_m_before")
    if prior_max is not None:
        m_before = F.greatest(m_before, F.lit(prior_max))
    cutoff = F.date_sub(m_before, lookback_days)
    if first_run:
        cutoff = F.when(F.col("k") == 1, F.lit(None).cast("date")).otherwise(cutoff)
    cut = cut.select("k", cutoff.alias("c"))

    # 5. K(d): the last pending load whose cutoff admits day d (cutoffs never
    # decrease). Computed over the small union of cutoffs and days; both are
    # bounded by the calendar, not by data volume.
    days = effective.select("order_date").distinct()
    events = cut.select(F.col("c").alias("_d"), "k", F.lit(0).alias("_t")).unionByName(
        days.select(F.col("order_date").alias("_d"), F.lit(None).cast("int").alias("k"),
                    F.lit(1).alias("_t"))
    )
    running = Window.orderBy(F.col("_d").asc_nulls_first(), "_t").rowsBetween(
        Window.unboundedPreceding, 0
    )
    admitted = (
        events.withColumn("K", F.coalesce(F.max("k").over(running), F.lit(0)))
        .where("_t = 1")
        .select(F.col("_d").alias("order_date"), "K")
    )

    # 6. For each key, the last admitted load with orders (j), then the
    # aggregate of the versions current at j. A key holds one customer's orders
    # of one day, so both come from one shuffle of the versions on the key.
    relevant = (
        effective.join(F.broadcast(admitted), "order_date")
        .where((F.greatest(F.col("s"), F.lit(1)) <= F.col("K")) & (F.col("e") > 1))
        .withColumn("_cand", F.least(F.col("e") - 1, F.col("K")))
    )
    last_load = F.max("_cand").over(Window.partitionBy("customer_id", "order_date"))
    current_at_j = relevant.withColumn("_j", last_load).where(
        (F.col("s") <= F.col("_j")) & (F.col("e") > F.col("_j"))
    )
    replaced = daily_customer_orders(current_at_j, more).persist(StorageLevel.MEMORY_AND_DISK)
    return Replay(replaced, [effective, replaced])


def replace_range(
    target: DataFrame, rebuilt: DataFrame, date_col: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Target rows outside ``[start, end)`` as they are, plus ``rebuilt`` rows
    inside it. A day in the range with no rebuilt rows ends empty."""
    in_range = (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))
    outside = target.where(~in_range | F.col(date_col).isNull())
    return outside.unionByName(rebuilt.where(in_range), allowMissingColumns=True)
