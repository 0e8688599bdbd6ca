"""Staging models and marts against equivalent SQL over the sf0.01 tables."""

import pytest

from martforge.plans import sales, shop
from tests.oracle import assert_same_rows, duck

CASES = [
    (shop.run_stg_customers, shop.STG_CUSTOMERS_SQL),
    (shop.run_stg_locations, shop.STG_LOCATIONS_SQL),
    (shop.run_stg_order_items, shop.STG_ORDER_ITEMS_SQL),
    (shop.run_stg_orders, shop.STG_ORDERS_SQL),
    (shop.run_stg_products, shop.STG_PRODUCTS_SQL),
    (shop.run_stg_supplies, shop.STG_SUPPLIES_SQL),
    (shop.run_order_items, shop.ORDER_ITEMS_SQL),
    (shop.run_orders, shop.ORDERS_MART_SQL),
    (shop.run_full_build, shop.CUSTOMERS_MART_SQL),
    (shop.run_money_identity_check, shop.MONEY_IDENTITY_CHECK_SQL),
    (sales.run_stg_customers, sales.STG_CUSTOMERS_SQL),
    (sales.run_stg_orders, sales.STG_ORDERS_SQL),
    (sales.run_stg_orders_card_flag, sales.STG_ORDERS_CARD_FLAG_SQL),
    (sales.run_customer_order_summary, sales.CUSTOMER_ORDER_SUMMARY_SQL),
    (sales.run_daily, sales.DAILY_SALES_SQL),
    (sales.run_negative_gross_days, sales.NEGATIVE_GROSS_DAYS_SQL),
    (sales.run_full_build, sales.DIM_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), duck(source), sql)
