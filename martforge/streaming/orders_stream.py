"""Stream over arriving raw order files that maintains the daily
customer-order fact under the lookback and key-replacement rules.

Arriving rows are landed first. A second stream reads each landed row once and
keeps the versions of every order in keyed streaming state, so a micro-batch
gets the whole history of the orders it touches without reading older rows.
The fact's rules reach back a few days only: the orders of those days are
carried from batch to batch in a small table, and the rows that a batch
replaces are added to the fact, in which the newest row of a key counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import ntz, shift_days
from martforge.operators.incremental import replay_loads
from martforge.operators.versions import latest_version
from martforge.plans import subs
from martforge.session import new_work_dir
from martforge.sources.runs import TableRuns
from martforge.sources.sinks import path_exists
from martforge.sources.tables import RAW_SCHEMAS, table_pattern
from martforge.streaming.landing import land_batch, run_available

RECENT_ORDERS = "recent_orders"
LOOKBACK_DAYS = 3


def order_histories(raw_orders: DataFrame) -> DataFrame:
    """All versions of each order in one row; over a stream, they are its state."""
    versions = subs.order_versions(raw_orders)
    return versions.groupBy("order_id").agg(
        F.collect_set(F.struct(*(c for c in versions.columns if c != "order_id"))).alias("versions"))


def apply_complete_loads(
    runs: TableRuns, touched: DataFrame | None, included: Mapping[str, int], final: bool = False,
) -> None:
    """Apply every load that is complete and not yet applied to the fact.

    ``touched`` has the histories of the orders with new rows. Files arrive in
    load order, so once a later load has been seen every earlier one is
    complete; the newest load waits until a later one appears or the input
    ends (``final``).
    """
    histories, carried = touched, runs.read(RECENT_ORDERS)
    if carried is not None:
        histories = carried if touched is None else touched.unionByName(carried.join(touched, "order_id", "left_anti"))
    if histories is None:
        return
    # the fact's newest day and the newest applied load, one row
    before = runs.read("progress")
    progress = before.first() if before is not None else None
    applied, newest_day = (progress["applied"], progress["order_date"]) if progress else (None, None)

    versions = histories.select("order_id", F.inline("versions"))
    waiting = versions if applied is None else versions.where(F.col("loaded_at") > ntz(applied))
    loads = sorted(r["loaded_at"] for r in waiting.select("loaded_at").distinct().collect())
    loads = loads if final else loads[:-1]
    spark = runs.spark
    if loads:
        prior = None if applied is None else before.where("order_date is not null")
        replay = replay_loads(versions.where(F.col("loaded_at") <= ntz(loads[-1])), prior, loads, LOOKBACK_DAYS)
        subs.check_fact(runs.write(subs.FACT, replay.replaced))
        days = [newest_day, replay.replaced.agg(F.max("order_date")).first()[0]]
        newest_day, applied = max((day for day in days if day), default=None), loads[-1]
        replay.release()
    else:
        runs.write(subs.FACT, spark.createDataFrame([], subs.FACT_SCHEMA))
    needed = F.lit(applied is None)
    if applied is not None:
        needed = F.exists("versions", lambda v: v["loaded_at"] > ntz(applied))
    if newest_day is not None:
        first_day = shift_days(F.lit(newest_day), -LOOKBACK_DAYS)
        needed = needed | F.exists("versions", lambda v: v["order_date"] >= first_day)
    runs.write(RECENT_ORDERS, histories.where(needed))
    runs.write("progress", spark.createDataFrame([(applied, newest_day)], "applied timestamp_ntz, order_date date"))
    runs.finish(included)


def maintain_fact_from_stream(
    spark: SparkSession, source_dir: str, file_pattern: str, state_dir: str,
    max_files_per_trigger: int | None = None,
    input_complete: bool = False,
) -> DataFrame:
    """Land arriving order files under their batch ids and apply completed loads.

    The newest load may still be arriving, so it is applied only once a later
    load appears, or at the end of this run when the caller declares the
    input finished (``input_complete``). Rows that arrive later still, in a
    load already applied, raise ``LateRows`` before they are landed.
    """
    landing, fact = f"{state_dir}/landed_orders", f"{state_dir}/fact"

    def land(batch: DataFrame, batch_id: int) -> None:
        progress = TableRuns(spark, fact).read("progress")
        applied = progress.first()["applied"] if progress is not None else None
        late = [] if applied is None else batch.where(F.col("loaded_at") <= ntz(applied)).limit(1).collect()
        if late:
            raise subs.LateRows(f"{subs.FACT} is built load by load and cannot take late rows of "
                                f"{late[0]['loaded_at']}; rebuild it from all loads")
        land_batch(batch, batch_id, landing)

    def advance(batch: DataFrame, batch_id: int) -> None:
        runs = TableRuns(spark, fact)
        if runs.included().get("batch", -1) >= batch_id:
            return  # replayed after it was applied
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        apply_complete_loads(runs, batch, {"batch": batch_id})
        batch.unpersist()

    run_available(spark, source_dir, file_pattern, RAW_SCHEMAS["raw_orders"], f"{state_dir}/_checkpoint",
                  land, max_files_per_trigger)
    if path_exists(spark, landing):  # else no file has arrived yet
        run_available(spark, landing, "*.parquet", RAW_SCHEMAS["raw_orders"], f"{state_dir}/_fact_checkpoint",
                      advance, transform=order_histories)
    runs = TableRuns(spark, fact)
    if input_complete:
        apply_complete_loads(runs, None, runs.included(), final=True)
    return read_streamed_fact(runs)


def read_streamed_fact(runs: TableRuns) -> DataFrame:
    """The newest row of every key."""
    parts = runs.read_parts(subs.FACT)
    if parts is None:
        return runs.spark.createDataFrame([], subs.FACT_SCHEMA)
    return latest_version(parts, "customer_order_key", ["run"]).drop("run")


def run_daily_fact_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the finished order table and maintain the fact from it."""
    return maintain_fact_from_stream(
        spark, table_pattern(source_dir, "raw_orders"), "*", new_work_dir(spark, "orders-stream"),
        input_complete=True,
    )
