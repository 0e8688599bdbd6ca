"""Streams over arriving raw transaction files: land them, and keep the daily
revenue table current by recomputing only the customer-days a batch touches."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import finance
from martforge.functions.columns import surrogate_key
from martforge.operators.versions import latest_version
from martforge.session import new_work_dir
from martforge.sources.runs import TableRuns
from martforge.sources.tables import RAW_SCHEMAS, table_pattern
from martforge.streaming.landing import land_batch, read_landed, run_available

REVENUE = "int_daily_revenue"
DAY_KEY = ["customer_id", "transaction_date"]
RAW_COLUMNS = [c.split(" ")[0] for c in RAW_SCHEMAS["raw_transactions"].split(", ")]


def land_transactions(
    spark: SparkSession, source_dir: str, file_pattern: str, landing_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every arriving transaction file, each row once per occurrence,
    tagged with the micro-batch that landed it."""
    run_available(
        spark, source_dir, file_pattern, RAW_SCHEMAS["raw_transactions"], checkpoint,
        lambda batch, batch_id: land_batch(batch, batch_id, landing_path),
        max_files_per_trigger,
    )
    return read_landed(spark, landing_path, RAW_SCHEMAS["raw_transactions"])


def refresh_touched_days(
    spark: SparkSession, landing_path: str, revenue_dir: str, batch_id: int
) -> None:
    """Recompute the daily revenue rows of the customer-days batch
    ``batch_id`` touches, from every landed version.

    A batch touches the days of its rows and the days of earlier versions of
    the same transactions (a transaction can move day). Their new rows are
    added as a part of the revenue table, in which the newest row of a
    customer-day counts; one left without transactions gets a row without a
    count. A batch that is replayed after it was stored changes nothing.
    """
    runs = TableRuns(spark, revenue_dir)
    if runs.included().get("batch", -1) >= batch_id:
        return
    landed = read_landed(spark, landing_path, RAW_SCHEMAS["raw_transactions"])
    # one scan of the three key columns serves both lookups below
    keys = landed.select("transaction_id", "batch_id", *DAY_KEY).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    batch_ids = keys.where(F.col("batch_id") == batch_id).select("transaction_id").distinct()
    touched = keys.join(batch_ids, "transaction_id", "left_semi").select(*DAY_KEY).distinct()
    on_touched = keys.join(touched, DAY_KEY, "left_semi").select("transaction_id").distinct()
    candidates = landed.join(on_touched, "transaction_id", "left_semi").select(*RAW_COLUMNS)
    recomputed = finance.daily_revenue(finance.revenue_transactions(candidates))
    emptied = touched.join(recomputed, DAY_KEY, "left_anti").withColumn("revenue_key", surrogate_key(*DAY_KEY))
    runs.write(REVENUE, recomputed.join(touched, DAY_KEY, "left_semi").unionByName(emptied, allowMissingColumns=True))
    runs.finish({"batch": batch_id})
    keys.unpersist()


def maintain_daily_revenue(
    spark: SparkSession, source_dir: str, file_pattern: str, state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream arriving transaction files into the daily revenue table.

    Each micro-batch is landed under its batch id, then the customer-days it
    touches are recomputed. Replaying a batch repeats both steps with the
    same result, so a restart never loses or double-counts a transaction.
    """
    landing = f"{state_dir}/landed_transactions"
    revenue = f"{state_dir}/revenue"

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, landing)
        refresh_touched_days(spark, landing, revenue, batch_id)

    run_available(spark, source_dir, file_pattern, RAW_SCHEMAS["raw_transactions"],
                  f"{state_dir}/_checkpoint", process, max_files_per_trigger)
    return read_revenue(spark, state_dir)


def read_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = TableRuns(spark, f"{state_dir}/revenue").read_parts(REVENUE)
    if parts is None:
        nothing = spark.createDataFrame([], RAW_SCHEMAS["raw_transactions"])
        revenue = finance.daily_revenue(finance.revenue_transactions(nothing))
    else:
        revenue = latest_version(parts, "revenue_key", ["run"]).where("transaction_count is not null")
    return revenue.select(
        "revenue_key", "customer_id", "transaction_date", "transaction_count", "refund_count",
        "gross_revenue_usd", "refund_amount_usd", "net_revenue_usd", "last_updated_at",
    )


def run_landing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = new_work_dir(spark, "transactions-landing")
    return land_transactions(
        spark, table_pattern(source_dir, "raw_transactions"), "*", f"{work}/landed_transactions",
        f"{work}/_checkpoint",
    )


def run_daily_revenue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintain_daily_revenue(
        spark, table_pattern(source_dir, "raw_transactions"), "*",
        new_work_dir(spark, "transactions-revenue"),
    )


# Equivalent SQL (DuckDB): the landed rows are the source rows (batch ids
# depend on file arrival, so they are not compared here).
LANDING_SQL = "select *, cast(0 as bigint) as batch_id from raw_transactions"
