"""Marketing domain: revenue by customer segment, read from finance's
published revenue table rather than from raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import month_start
from martforge.operators.quality import Check, run_checks
from martforge.plans import finance
from martforge.session import new_work_dir
from martforge.sources.sinks import publish_table
from martforge.sources.tables import Sources

SEGMENTS = ("premium", "standard", "trial")


def stg_segments(raw_segments: DataFrame) -> DataFrame:
    """Segments with the cohort month as a date (NULL when malformed)."""
    return raw_segments.select(
        "customer_id", "segment", "acquisition_channel",
        month_start("cohort_month").alias("cohort_month"),
    )


def revenue_by_segment(revenue: DataFrame, segments: DataFrame) -> DataFrame:
    """Each customer-day of revenue with the customer's segment rows.

    A customer with several segment rows appears once per row; a customer
    without one keeps NULL segment columns.
    """
    joined = revenue.join(segments, "customer_id", "left")
    return joined.select(
        "transaction_date", "customer_id", "segment", "acquisition_channel", "cohort_month",
        "transaction_count", "gross_revenue_usd", "refund_amount_usd", "net_revenue_usd",
        "refund_count",
    )


def segment_report(by_segment: DataFrame) -> DataFrame:
    """Revenue and customer-days per segment and channel, highest revenue first.

    The doubles hold exact cents, so they are summed as decimals and the total
    does not depend on the order rows arrive in.
    """
    return (
        by_segment.groupBy("segment", "acquisition_channel")
        .agg(
            F.sum(F.col("net_revenue_usd").cast("decimal(26,2)")).cast("double").alias("total_revenue"),
            F.count(F.lit(1)).alias("customer_days"),
        )
        .orderBy(F.col("total_revenue").desc(), "segment", "acquisition_channel")
    )


def segment_build(
    spark: SparkSession, source_dir: str, target_dir: str, published: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Stage and check segments and store the segment revenue table below
    ``target_dir``, reading finance's published revenue table (built here
    first when ``published`` is not given)."""
    if published is None:
        published = finance.contracted_build(spark, source_dir, f"{target_dir}/finance")["revenue"]
    segments = publish_table(
        stg_segments(Sources(spark, source_dir).raw_customer_segments), f"{target_dir}/stg_segments"
    )
    checks = publish_table(
        run_checks(segments, [
            Check("not_null_segments_customer_id", "not_null", column="customer_id"),
            Check("accepted_values_segment", "accepted_values", column="segment", values=SEGMENTS),
        ]),
        f"{target_dir}/check_results",
    )
    table = publish_table(
        revenue_by_segment(published, segments), f"{target_dir}/dim_customer_revenue_by_segment"
    )
    return {"revenue_by_segment": table, "segments": segments, "checks": checks}


def run_stg_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_segments(Sources(spark, source_dir).raw_customer_segments)


def run_segment_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_build(spark, source_dir, new_work_dir(spark, "marketing"))["revenue_by_segment"]


def run_segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    revenue = finance.revenue(
        finance.daily_revenue(finance.revenue_transactions(src.raw_transactions))
    )
    return segment_report(revenue_by_segment(revenue, stg_segments(src.raw_customer_segments)))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

STG_SEGMENTS_SQL = """
select customer_id, segment, acquisition_channel,
       case when regexp_full_match(cohort_month, '[0-9]{4}-[0-9]{1,2}')
                 and cast(split_part(cohort_month, '-', 2) as integer) between 1 and 12
            then make_date(cast(split_part(cohort_month, '-', 1) as integer),
                           cast(split_part(cohort_month, '-', 2) as integer), 1)
       end as cohort_month
from raw_customer_segments
"""

REVENUE_BY_SEGMENT_SQL = f"""
select r.transaction_date, r.customer_id, s.segment, s.acquisition_channel, s.cohort_month,
       r.transaction_count, r.gross_revenue_usd, r.refund_amount_usd, r.net_revenue_usd,
       r.refund_count
from ({finance.REVENUE_SQL}) r left join ({STG_SEGMENTS_SQL}) s on r.customer_id = s.customer_id
"""

SEGMENT_REPORT_SQL = f"""
select segment, acquisition_channel,
       cast(sum(cast(net_revenue_usd as decimal(26,2))) as double) as total_revenue,
       cast(count(*) as bigint) as customer_days
from ({REVENUE_BY_SEGMENT_SQL})
group by segment, acquisition_channel
order by total_revenue desc, segment nulls first, acquisition_channel nulls first
"""
