"""Finance, reconciliation and marketing jobs against equivalent SQL."""

import pytest

from martforge.plans import finance, marketing
from tests.oracle import assert_same_rows, duck

CASES = [
    (finance.run_stg_transactions, finance.STG_TRANSACTIONS_SQL),
    (finance.run_daily_revenue, finance.DAILY_REVENUE_SQL),
    (finance.run_contracted_build, finance.REVENUE_SQL),
    (finance.run_revenue_v1, finance.REVENUE_V1_SQL),
    (finance.run_revenue_v2, finance.REVENUE_V2_SQL),
    (finance.run_negative_net_without_refund, finance.NEGATIVE_NET_WITHOUT_REFUND_SQL),
    (finance.run_contract_constraint_check, finance.CONTRACT_CONSTRAINTS_SQL),
    (finance.run_legacy_reconciliation, finance.RECONCILE_SUMMARY_SQL),
    (finance.run_reconcile_detail, finance.RECONCILE_DETAIL_SQL),
    (finance.run_reconcile_negated_refunds, finance.RECONCILE_SUMMARY_NEGATED_REFUNDS_SQL),
    (finance.run_reconcile_by_day, finance.RECONCILE_BY_DAY_SQL),
    (marketing.run_stg_segments, marketing.STG_SEGMENTS_SQL),
    (marketing.run_segment_build, marketing.REVENUE_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), duck(source), sql)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_segment_report_order_and_rows(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(
        marketing.run_segment_report(spark, source), duck(source), marketing.SEGMENT_REPORT_SQL,
        ordered=True,
    )


def test_schema_check_reports_money_types(spark, sf_dir):
    rows = {tuple(r) for r in finance.run_contract_schema_check(spark, sf_dir).collect()}
    assert rows == {
        ("gross_revenue_usd", "double", "decimal(26,2)", "type"),
        ("refund_amount_usd", "double", "decimal(26,2)", "type"),
        ("net_revenue_usd", "double", "decimal(26,2)", "type"),
    }


def test_net_is_gross_plus_refund(spark, sf_dir):
    d = finance.run_daily_revenue(spark, sf_dir)
    assert d.where("net_revenue_usd != gross_revenue_usd + refund_amount_usd").count() == 0
