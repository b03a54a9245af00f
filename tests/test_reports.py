import pytest

from tillflow import jobs
from tillflow.plans import reports
from tillflow.sources import tables
from tests.oracle import assert_matches


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_four_reports_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_matches(jobs.top_products(spark, d), d, reports.TOP_PRODUCTS_DUCKDB, ordered=True)
    assert_matches(jobs.top_products_in_month(spark, d), d, reports.TOP_PRODUCTS_IN_MONTH_DUCKDB, ordered=True)
    assert_matches(
        jobs.top_products_in_month_fixed_offset(spark, d),
        d,
        reports.TOP_PRODUCTS_IN_MONTH_FIXED_OFFSET_DUCKDB,
        ordered=True,
    )
    assert_matches(jobs.revenue_by_product(spark, d), d, reports.REVENUE_BY_PRODUCT_DUCKDB, ordered=True)
    assert_matches(jobs.revenue_by_shop(spark, d), d, reports.REVENUE_BY_SHOP_DUCKDB, ordered=True)
    assert_matches(
        jobs.revenue_by_shop_fixed_offset(spark, d), d, reports.REVENUE_BY_SHOP_FIXED_OFFSET_DUCKDB, ordered=True
    )
    assert_matches(jobs.units_by_product(spark, d), d, reports.UNITS_BY_PRODUCT_DUCKDB)
    assert_matches(jobs.revenue_by_product_in_month(spark, d), d, reports.REVENUE_BY_PRODUCT_IN_MONTH_DUCKDB, ordered=True)


def test_sql_twins_equal_dataframe_reports(spark, sf001):
    sales = tables.pos_lines(spark, sf001)
    reports.register_sales(sales, "store_view")
    assert reports.top_products_sql(spark, "store_view", 7).collect() == reports.top_products(sales, 7).collect()
    assert reports.revenue_by_product_sql(spark, "store_view").collect() == reports.revenue_by_product(sales).collect()


def test_reconcile_reports_finds_lost_shops(spark, sf001):
    diff = jobs.reconcile_reports(spark, sf001)
    assert_matches(diff, sf001, reports.RECONCILE_SHOP_MONTH_RULES_DUCKDB)
    sides = {r.side for r in diff.collect()}
    assert "left_only" in sides


def test_top_products_refuses_bad_arguments(spark, sf001):
    sales = tables.pos_lines(spark, sf001)
    with pytest.raises(ValueError):
        reports.top_products(sales, -1)
    with pytest.raises(ValueError):
        reports.top_products_in_month(sales, 5, 202113)
    with pytest.raises(ValueError):
        reports.revenue_by_shop(sales, "2021-01")
    assert reports.top_products(sales, 0).collect() == []
    assert reports.revenue_by_shop(sales, 202103 + 100).count() >= 0
