"""Streams over arriving files: multi-batch runs with a stop and restart end
equal to the batch jobs, and landing a batch twice adds nothing."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.plans import finance, subs
from martforge.session import new_work_dir
from martforge.sources.runs import TableRuns
from martforge.sources.tables import Sources
from martforge.streaming import orders_stream, transactions_stream
from tests.oracle import rows_of_spark


def _write_chunks(spark, df, chunk_col_expr, folder):
    """Write ``df`` as one Parquet file per chunk value, in chunk order, into
    a staging area; returns the file paths in arrival order."""
    staging = tempfile.mkdtemp(prefix="chunks-")
    values = sorted(r[0] for r in df.select(chunk_col_expr.alias("c")).distinct().collect())
    files = []
    for i, v in enumerate(values):
        out = f"{staging}/{i}"
        df.where(chunk_col_expr == v).coalesce(1).write.parquet(out)
        part = glob.glob(f"{out}/part-*.parquet")[0]
        target = os.path.join(folder, f"chunk-{i:03d}.parquet")
        files.append((part, target))
    return files


def _arrive(files, until=None):
    for n, (src, dst) in enumerate(files[:until]):
        if not os.path.exists(dst):
            shutil.copyfile(src, dst)
            os.utime(dst, (1_700_000_000 + n, 1_700_000_000 + n))


def _same(a, b):
    return sorted(map(str, rows_of_spark(a))) == sorted(map(str, rows_of_spark(b)))


def test_orders_stream_restart_equals_batch(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    folder = tempfile.mkdtemp(prefix="arriving-orders-")
    files = _write_chunks(spark, raw, F.date_format("loaded_at", "yyyy-MM"), folder)
    state = new_work_dir(spark, "test-orders-stream")
    _arrive(files, until=5)
    orders_stream.maintain_fact_from_stream(spark, folder, "*.parquet", state, max_files_per_trigger=2)
    _arrive(files)
    fact = orders_stream.maintain_fact_from_stream(
        spark, folder, "*.parquet", state, max_files_per_trigger=3, input_complete=True
    )
    assert _same(fact, subs.run_incremental(spark, small_dir))


def test_orders_stream_carries_recent_orders_only_and_rejects_late_rows(spark, small_dir):
    raw = Sources(spark, small_dir).raw_orders
    loads = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    folder = tempfile.mkdtemp(prefix="arriving-recent-")
    on_time = raw.where(F.col("loaded_at") <= loads[200])
    files = _write_chunks(spark, on_time, F.date_format("loaded_at", "yyyy-MM"), folder)
    state = new_work_dir(spark, "test-recent-orders")
    _arrive(files)
    fact = orders_stream.maintain_fact_from_stream(spark, folder, "*.parquet", state, input_complete=True)
    newest = fact.agg(F.max("order_date")).first()[0]
    carried = TableRuns(spark, f"{state}/fact").read(orders_stream.RECENT_ORDERS)
    orders = on_time.select("id").distinct().count()
    assert 0 < carried.count() < orders / 5
    assert carried.where(~F.exists("versions", lambda v: F.date_add(v["order_date"], 3) >= F.lit(newest))).count() == 0
    # a file that arrives after its load was applied is refused before it is landed
    late = _write_chunks(spark, on_time.where(F.col("loaded_at") == loads[100]), F.lit(1), folder)
    _arrive([(late[0][0], os.path.join(folder, "late.parquet"))])
    with pytest.raises(Exception, match="cannot take late rows"):
        orders_stream.maintain_fact_from_stream(spark, folder, "*.parquet", state)
    assert spark.read.parquet(f"{state}/landed_orders").count() == on_time.count()
    assert _same(orders_stream.read_streamed_fact(TableRuns(spark, f"{state}/fact")), fact)


def test_transactions_stream_any_order_equals_batch(spark, small_dir):
    raw = Sources(spark, small_dir).raw_transactions
    folder = tempfile.mkdtemp(prefix="arriving-transactions-")
    # arbitrary file order: chunks by a hash of the id, not by time
    files = _write_chunks(spark, raw, F.pmod(F.xxhash64("transaction_id", "updated_at"), F.lit(5)), folder)
    state = new_work_dir(spark, "test-transactions-stream")
    _arrive(files, until=2)
    transactions_stream.maintain_daily_revenue(spark, folder, "*.parquet", state, max_files_per_trigger=1)
    _arrive(files)
    revenue = transactions_stream.maintain_daily_revenue(
        spark, folder, "*.parquet", state, max_files_per_trigger=1
    )
    assert _same(revenue, finance.run_daily_revenue(spark, small_dir))


def test_landing_keeps_every_row_once(spark, small_dir):
    raw = Sources(spark, small_dir).raw_transactions
    folder = tempfile.mkdtemp(prefix="arriving-landing-")
    files = _write_chunks(spark, raw, F.pmod(F.xxhash64("transaction_id"), F.lit(3)), folder)
    _arrive(files)
    work = new_work_dir(spark, "test-landing")
    landed = transactions_stream.land_transactions(
        spark, folder, "*.parquet", f"{work}/landed", f"{work}/ckpt", max_files_per_trigger=1
    )
    assert landed.select("batch_id").distinct().count() == 3
    assert _same(landed.drop("batch_id"), raw)


def test_landed_table_schema(spark, small_dir):
    landed = transactions_stream.run_landing_stream(spark, small_dir)
    assert landed.dtypes[-1] == ("batch_id", "bigint")
    assert [c for c, _ in landed.dtypes[:-1]] == Sources(spark, small_dir).raw_transactions.columns


def _empty_file_first(spark, df, folder):
    """An arriving file without rows, then all rows in one file."""
    files = _write_chunks(spark, df, F.lit(1), folder)
    staging = tempfile.mkdtemp(prefix="no-rows-")
    df.limit(0).coalesce(1).write.parquet(f"{staging}/0")
    empty = glob.glob(f"{staging}/0/part-*.parquet")[0]
    return [(empty, os.path.join(folder, "chunk-000-empty.parquet")), *files]


def test_orders_stream_waits_for_the_first_file(spark):
    folder = tempfile.mkdtemp(prefix="nothing-arrived-")
    state = new_work_dir(spark, "test-nothing-arrived")
    assert orders_stream.maintain_fact_from_stream(spark, folder, "*.parquet", state, input_complete=True).count() == 0
