"""Finance domain: contracted, versioned daily revenue and legacy reconciliation.

Transactions are reduced to their latest version, normalised and summed per
customer-day in exact decimals. The contracted revenue table publishes money
as doubles under a schema and constraint contract, next to a deprecated v1
and a v2 with a refund rate. Reconciliation pairs the legacy system's daily
summary with the new figures.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import cents_to_dollars, flag, normalize, safe_ratio, surrogate_key
from martforge.operators.contracts import (
    Contract,
    ContractViolation,
    check_constraints,
    check_schema,
)
from martforge.operators.reconcile import reconcile_by, reconcile_rows, reconcile_summary
from martforge.operators.versions import current_transactions, current_versions_sql
from martforge.session import new_work_dir
from martforge.sources.sinks import publish_table
from martforge.sources.tables import Sources

# Published revenue contract and its two versions (columns in order).
REVENUE_CONTRACT = Contract(
    name="fct_revenue",
    columns=(
        ("revenue_key", "string"),
        ("customer_id", "string"),
        ("transaction_date", "date"),
        ("transaction_count", "bigint"),
        ("refund_count", "bigint"),
        ("gross_revenue_usd", "double"),
        ("refund_amount_usd", "double"),
        ("net_revenue_usd", "double"),
        ("last_updated_at", "timestamp_ntz"),
    ),
    not_null=(
        "revenue_key", "customer_id", "transaction_date", "transaction_count", "refund_count",
        "gross_revenue_usd", "refund_amount_usd", "net_revenue_usd", "last_updated_at",
    ),
    primary_key="revenue_key",
)

REVENUE_V1_CONTRACT = Contract(
    name="fct_revenue_v1",
    columns=tuple(c for c in REVENUE_CONTRACT.columns if c[0] != "refund_count"),
    not_null=tuple(c for c in REVENUE_CONTRACT.not_null if c != "refund_count"),
    primary_key="revenue_key",
)

REVENUE_V2_CONTRACT = Contract(
    name="fct_revenue_v2",
    columns=tuple(
        ("net_amount_usd", t) if n == "net_revenue_usd" else (n, t)
        for n, t in REVENUE_CONTRACT.columns
    ) + (("refund_rate", "double"),),
    not_null=tuple(
        "net_amount_usd" if c == "net_revenue_usd" else c for c in REVENUE_CONTRACT.not_null
    ) + ("refund_rate",),
    primary_key="revenue_key",
)

# Raw transaction columns daily revenue uses.
REVENUE_COLUMNS_USED = ("customer_id", "transaction_date", "amount_cents", "status")

# ---------------------------------------------------------------------------
# Models


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Latest version of each transaction, dollars, normalised text and a
    refund flag that is never NULL. The amount's sign is kept as given."""
    t = current_transactions(raw_transactions)
    status = normalize("status")
    return t.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        cents_to_dollars("amount_cents").alias("amount_usd"),
        "currency",
        normalize("payment_method").alias("payment_method"),
        status.alias("status"),
        "updated_at",
        flag(status == "refunded").alias("is_refund"),
    )


def revenue_transactions(raw_transactions: DataFrame) -> DataFrame:
    """The staged transaction columns daily revenue needs. Only those raw
    columns are read (copies of one version are told apart on them), so
    currency and payment method are never scanned."""
    t = current_transactions(raw_transactions, REVENUE_COLUMNS_USED)
    status = normalize("status")
    return t.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        cents_to_dollars("amount_cents").alias("amount_usd"),
        "updated_at",
        flag(status == "refunded").alias("is_refund"),
    )


def daily_revenue(transactions: DataFrame, negate_refunds: bool = False) -> DataFrame:
    """Revenue per customer-day in exact decimals, keyed by a surrogate key.

    Gross sums non-refund amounts of every status, refunds sum refund amounts,
    and net sums everything (so net = gross + refund). A sum over nothing is 0.
    With ``negate_refunds`` each refund enters the refund total and net as
    minus its absolute value, the legacy system's sign convention.
    """
    amount = F.col("amount_usd")
    refund = F.col("is_refund")
    refund_amount = -F.abs(amount) if negate_refunds else amount
    signed = F.when(refund, refund_amount).otherwise(amount)
    zero = F.lit(0).cast("decimal(26,2)")
    per_day = transactions.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(refund).alias("refund_count"),
        F.coalesce(F.sum(F.when(~refund, amount)), zero).cast("decimal(26,2)").alias("gross_revenue_usd"),
        F.coalesce(F.sum(F.when(refund, refund_amount)), zero).cast("decimal(26,2)").alias("refund_amount_usd"),
        F.coalesce(F.sum(signed), zero).cast("decimal(26,2)").alias("net_revenue_usd"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return per_day.select(
        surrogate_key("customer_id", "transaction_date").alias("revenue_key"),
        "customer_id",
        "transaction_date",
        "transaction_count",
        "refund_count",
        "gross_revenue_usd",
        "refund_amount_usd",
        "net_revenue_usd",
        "last_updated_at",
    )


def revenue(daily: DataFrame) -> DataFrame:
    """The contracted revenue table: exact sums published as doubles.

    Nothing else is cast or dropped, so that a contract check sees what the
    model really produces.
    """
    money = ("gross_revenue_usd", "refund_amount_usd", "net_revenue_usd")
    return daily.withColumns({name: F.col(name).cast("double") for name in money})


def revenue_v1(contracted: DataFrame) -> DataFrame:
    return contracted.drop("refund_count")


def revenue_v2(contracted: DataFrame) -> DataFrame:
    return contracted.withColumnRenamed("net_revenue_usd", "net_amount_usd").withColumn(
        "refund_rate", safe_ratio("refund_count", "transaction_count", 4)
    )


def negative_net_without_refund(contracted: DataFrame) -> DataFrame:
    """Customer-days with negative net revenue and no refund."""
    return contracted.where(
        (F.col("net_revenue_usd") < 0) & (F.col("refund_count") == 0)
    ).select("customer_id", "transaction_date", "net_revenue_usd", "refund_count")


def legacy_side(legacy_summary: DataFrame) -> DataFrame:
    return legacy_summary.select(
        "customer_id",
        F.col("revenue_date").alias("transaction_date"),
        F.col("total_revenue_usd").alias("net_revenue_usd"),
        "transaction_count",
    )


def legacy_reconciliation_rows(legacy_summary: DataFrame, daily: DataFrame) -> DataFrame:
    return reconcile_rows(
        legacy_side(legacy_summary), daily, ["customer_id", "transaction_date"]
    )


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def _daily(spark: SparkSession, source_dir: str, negate_refunds: bool = False) -> DataFrame:
    return daily_revenue(
        revenue_transactions(Sources(spark, source_dir).raw_transactions), negate_refunds
    )


def run_stg_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_transactions(Sources(spark, source_dir).raw_transactions)


def run_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily(spark, source_dir)


def publish_contracted(
    daily: DataFrame, target_dir: str, versions: Sequence[str] = ("revenue", "revenue_v1", "revenue_v2"),
) -> dict[str, DataFrame]:
    """Check the contracted table and both versions, and publish those asked for.

    The exact daily revenue is stored beside the target first (cutting
    lineage), every version is checked against its contract over all rows, and
    only then are the tables written; a failed contract raises before
    anything is in ``target_dir``.
    """
    staged = publish_table(daily, f"{target_dir.rstrip('/')}-staged-{uuid.uuid4().hex}/int_daily_revenue")
    contracted = revenue(staged)
    v1 = revenue_v1(contracted)
    v2 = revenue_v2(contracted)
    for df, contract in ((contracted, REVENUE_CONTRACT), (v1, REVENUE_V1_CONTRACT),
                         (v2, REVENUE_V2_CONTRACT)):
        schema_problems = check_schema(df, contract).collect()
        if schema_problems:
            raise ContractViolation(f"{contract.name}: schema differs: {schema_problems}")
    # The three versions hold the same rows and key, and v2 carries every
    # constrained column of all three (net under its new name), so one
    # aggregation over v2 checks every version's not-null and key constraints.
    failing = [
        (r["constraint_name"], r["failures"])
        for r in check_constraints(v2, REVENUE_V2_CONTRACT).where("status = 'fail'").collect()
    ]
    if failing:
        raise ContractViolation(f"revenue contracts fail: {failing}")
    tables = {"revenue": contracted, "revenue_v1": v1, "revenue_v2": v2}
    return {"daily": staged} | {name: publish_table(tables[name], f"{target_dir}/fct_{name}") for name in versions}


def contracted_build(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Stage, aggregate, check and publish the finance tables below
    ``target_dir``; also stores the negative-net report."""
    out = publish_contracted(_daily(spark, source_dir), target_dir)
    out["negative_net_without_refund"] = publish_table(
        negative_net_without_refund(out["revenue"]), f"{target_dir}/negative_net_without_refund"
    )
    return out


def run_contracted_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance build; returns the published contracted revenue table."""
    return contracted_build(spark, source_dir, new_work_dir(spark, "finance"))["revenue"]


def run_revenue_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 1 of the revenue table, published alone after all contracts held."""
    return publish_contracted(
        _daily(spark, source_dir), new_work_dir(spark, "finance-v1"), ["revenue_v1"])["revenue_v1"]


def run_revenue_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 2 of the revenue table, published alone after all contracts held."""
    return publish_contracted(
        _daily(spark, source_dir), new_work_dir(spark, "finance-v2"), ["revenue_v2"])["revenue_v2"]


def run_negative_net_without_refund(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_net_without_refund(revenue(_daily(spark, source_dir)))


def run_contract_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema check of the exact daily revenue against the revenue contract."""
    return check_schema(_daily(spark, source_dir), REVENUE_CONTRACT)


def run_contract_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and primary-key check over every row of the contracted table."""
    return check_constraints(revenue(_daily(spark, source_dir)), REVENUE_CONTRACT)


def run_legacy_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return reconcile_summary(
        legacy_reconciliation_rows(src.legacy_revenue_summary, _daily(spark, source_dir))
    )


def run_reconcile_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return legacy_reconciliation_rows(src.legacy_revenue_summary, _daily(spark, source_dir))


def run_reconcile_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation status counts per revenue date."""
    src = Sources(spark, source_dir)
    rows = legacy_reconciliation_rows(src.legacy_revenue_summary, _daily(spark, source_dir))
    return reconcile_by(rows, "transaction_date")


def run_reconcile_negated_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return reconcile_summary(
        legacy_reconciliation_rows(
            src.legacy_revenue_summary, _daily(spark, source_dir, negate_refunds=True)
        )
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw tables, used by the tests.

STG_TRANSACTIONS_SQL = """
select transaction_id, customer_id, transaction_date,
       cast(cast(amount_cents as decimal(18,0)) * 0.01 as decimal(16,2)) as amount_usd,
       currency, lower(trim(payment_method)) as payment_method, lower(trim(status)) as status,
       updated_at, coalesce(lower(trim(status)) = 'refunded', false) as is_refund
from raw_transactions
qualify row_number() over (
    partition by transaction_id
    order by updated_at desc, customer_id nulls first, transaction_date nulls first,
             amount_cents nulls first, currency nulls first, payment_method nulls first,
             status nulls first) = 1
"""


REVENUE_TRANSACTIONS_SQL = f"""
select transaction_id, customer_id, transaction_date,
       cast(cast(amount_cents as decimal(18,0)) * 0.01 as decimal(16,2)) as amount_usd,
       updated_at, coalesce(lower(trim(status)) = 'refunded', false) as is_refund
from ({current_versions_sql(
    "raw_transactions", "transaction_id", ["updated_at"],
    ["transaction_id", "customer_id", "transaction_date", "amount_cents", "status", "updated_at"],
)})
"""


def _daily_revenue_sql(negate_refunds: bool) -> str:
    refund_amount = "-abs(amount_usd)" if negate_refunds else "amount_usd"
    return f"""
select md5(customer_id || '-' || strftime(transaction_date, '%Y-%m-%d')) as revenue_key,
       customer_id, transaction_date,
       cast(count(*) as bigint) as transaction_count,
       cast(count(*) filter (where is_refund) as bigint) as refund_count,
       cast(coalesce(sum(amount_usd) filter (where not is_refund), 0) as decimal(26,2)) as gross_revenue_usd,
       cast(coalesce(sum({refund_amount}) filter (where is_refund), 0) as decimal(26,2)) as refund_amount_usd,
       cast(coalesce(sum(case when is_refund then {refund_amount} else amount_usd end), 0)
            as decimal(26,2)) as net_revenue_usd,
       max(updated_at) as last_updated_at
from ({REVENUE_TRANSACTIONS_SQL})
group by customer_id, transaction_date
"""


DAILY_REVENUE_SQL = _daily_revenue_sql(False)
DAILY_REVENUE_NEGATED_REFUNDS_SQL = _daily_revenue_sql(True)

REVENUE_SQL = f"""
select revenue_key, customer_id, transaction_date, transaction_count, refund_count,
       cast(gross_revenue_usd as double) as gross_revenue_usd,
       cast(refund_amount_usd as double) as refund_amount_usd,
       cast(net_revenue_usd as double) as net_revenue_usd, last_updated_at
from ({DAILY_REVENUE_SQL})
"""

REVENUE_V1_SQL = f"""
select revenue_key, customer_id, transaction_date, transaction_count, gross_revenue_usd,
       refund_amount_usd, net_revenue_usd, last_updated_at
from ({REVENUE_SQL})
"""

REVENUE_V2_SQL = f"""
select revenue_key, customer_id, transaction_date, transaction_count, refund_count,
       gross_revenue_usd, refund_amount_usd, net_revenue_usd as net_amount_usd, last_updated_at,
       case when transaction_count > 0
            then cast(round(cast(refund_count as decimal(20,0)) * 1.0000000000
                            / cast(transaction_count as decimal(20,0)), 4) as double)
            else 0.0 end as refund_rate
from ({REVENUE_SQL})
"""

NEGATIVE_NET_WITHOUT_REFUND_SQL = f"""
select customer_id, transaction_date, net_revenue_usd, refund_count
from ({REVENUE_SQL}) where net_revenue_usd < 0 and refund_count = 0
"""

CONTRACT_CONSTRAINTS_SQL = f"""
with r as ({REVENUE_SQL})
select constraint_name, failures, case when failures = 0 then 'pass' else 'fail' end as status
from (
  select 'not_null_revenue_key' as constraint_name, cast(count(*) filter (where revenue_key is null) as bigint) as failures from r
  union all select 'not_null_customer_id', cast(count(*) filter (where customer_id is null) as bigint) from r
  union all select 'not_null_transaction_date', cast(count(*) filter (where transaction_date is null) as bigint) from r
  union all select 'not_null_transaction_count', cast(count(*) filter (where transaction_count is null) as bigint) from r
  union all select 'not_null_refund_count', cast(count(*) filter (where refund_count is null) as bigint) from r
  union all select 'not_null_gross_revenue_usd', cast(count(*) filter (where gross_revenue_usd is null) as bigint) from r
  union all select 'not_null_refund_amount_usd', cast(count(*) filter (where refund_amount_usd is null) as bigint) from r
  union all select 'not_null_net_revenue_usd', cast(count(*) filter (where net_revenue_usd is null) as bigint) from r
  union all select 'not_null_last_updated_at', cast(count(*) filter (where last_updated_at is null) as bigint) from r
  union all select 'primary_key_revenue_key', cast(coalesce(sum(n) filter (where revenue_key is null or n > 1), 0) as bigint)
    from (select revenue_key, count(*) as n from r group by revenue_key)
)
"""


def _reconcile_detail_sql(daily_sql: str) -> str:
    return f"""
with l as (select customer_id, revenue_date as transaction_date, total_revenue_usd, transaction_count
           from legacy_revenue_summary),
     n as ({daily_sql})
select case when l.customer_id is not null and n.customer_id is not null then 'in_both'
            when l.customer_id is not null then 'in_legacy_only' else 'in_new_only' end as source,
       coalesce(l.customer_id, n.customer_id) as customer_id,
       coalesce(l.transaction_date, n.transaction_date) as transaction_date,
       l.total_revenue_usd as legacy_net_revenue_usd,
       n.net_revenue_usd as new_net_revenue_usd,
       cast(l.total_revenue_usd - n.net_revenue_usd as decimal(27,2)) as revenue_diff,
       l.transaction_count as legacy_count,
       n.transaction_count as new_count
from l full outer join n
  on l.customer_id = n.customer_id and l.transaction_date = n.transaction_date
"""


def _reconcile_summary_sql(daily_sql: str) -> str:
    return f"""
with d as ({_reconcile_detail_sql(daily_sql)})
select 'in_legacy_only' as match_status, cast(count(*) filter (where source = 'in_legacy_only') as bigint) as row_count from d
union all select 'in_new_only', cast(count(*) filter (where source = 'in_new_only') as bigint) from d
union all select 'in_both', cast(count(*) filter (where source = 'in_both') as bigint) from d
union all select 'value_discrepancies', cast(count(*) filter (where source = 'in_both' and abs(revenue_diff) > 0.01) as bigint) from d
"""


RECONCILE_DETAIL_SQL = _reconcile_detail_sql(DAILY_REVENUE_SQL)
RECONCILE_SUMMARY_SQL = _reconcile_summary_sql(DAILY_REVENUE_SQL)
RECONCILE_SUMMARY_NEGATED_REFUNDS_SQL = _reconcile_summary_sql(DAILY_REVENUE_NEGATED_REFUNDS_SQL)

RECONCILE_BY_DAY_SQL = f"""
select transaction_date,
       cast(count(*) filter (where source = 'in_legacy_only') as bigint) as in_legacy_only,
       cast(count(*) filter (where source = 'in_new_only') as bigint) as in_new_only,
       cast(count(*) filter (where source = 'in_both') as bigint) as in_both,
       cast(count(*) filter (where source = 'in_both' and abs(revenue_diff) > 0.01) as bigint)
           as value_discrepancies
from ({RECONCILE_DETAIL_SQL})
group by transaction_date
"""
