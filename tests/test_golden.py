"""Hand-written sales lines with known answers, dirty lines, and plan shape."""

import datetime

import pytest

from tillflow.plans import reports
from tillflow.schema import STORE_SCHEMA
from tillflow.sources.landing import version_lines

GOLDEN = [
    ("Shop-1-20210105-06.csv", 120210105060000, 1, "Tea", 2, 20000, 0),
    ("Shop-1-20210105-06.csv", 120210105060001, 2, "Latte", 3, 50000, 10),
    ("Shop-2-20210131-23.csv", 220210131230000, 3, "Bagel", 4, 15000, 5),
    ("Shop-10-20210105-06.csv", 1020210105060000, 1, "Tea", 5, 20000, 5),
    ("Shop-10-20210105-06.csv", 1020210105060001, 2, "Latte", 1, 50000, 0),
    ("Shop-2-20210201-06.csv", 220210201060000, 4, "Water", 1, 8000, 0),
    ("Shop-60-20211231-23.csv", 6020211231230000, 4, "Water", 2, 8000, 10),
]


@pytest.fixture(scope="module")
def golden(spark):
    loaded = datetime.datetime(2021, 12, 31, 23, 59)
    rows = [(o, p, n, a, pr, d, f, loaded) for f, o, p, n, a, pr, d in GOLDEN]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _t(df):
    return [tuple(r) for r in df.collect()]


def test_top_products(golden):
    assert _t(reports.top_products(golden, 2)) == [(1, "Tea", 7), (2, "Latte", 4)]
    assert _t(reports.top_products(golden, 99)) == [(1, "Tea", 7), (2, "Latte", 4), (3, "Bagel", 4), (4, "Water", 3)]
    assert _t(reports.top_products(golden, 0)) == []


def test_top_products_in_month_both_rules(golden):
    assert _t(reports.top_products_in_month(golden, 2, 202101)) == [(1, "Tea", 7), (2, "Latte", 4)]
    assert _t(reports.top_products_in_month(golden, 2, 202101, "fixed_offset")) == [(3, "Bagel", 4), (2, "Latte", 3)]
    assert _t(reports.top_products_in_month(golden, 2, 202102)) == [(4, "Water", 1)]


def test_revenue_by_product(golden):
    assert _t(reports.revenue_by_product(golden)) == [
        (2, "Latte", 199990),
        (1, "Tea", 139995),
        (3, "Bagel", 59995),
        (4, "Water", 23990),
    ]


@pytest.mark.parametrize(
    "month,rule,want",
    [
        (202101, "decoded", [(1, 189990), (2, 59995), (10, 149995)]),
        (202101, "fixed_offset", [(1, 189990), (2, 59995)]),
        (202112, "decoded", [(60, 15990)]),
        (202112, "fixed_offset", []),
        (202103, "decoded", []),
    ],
)
def test_revenue_by_shop(golden, month, rule, want):
    assert _t(reports.revenue_by_shop(golden, month, rule)) == want


def test_sql_twins_equal_dataframe_reports(spark, golden):
    reports.register_sales(golden, "golden_sales")
    for k in (0, 2, 99):
        assert _t(reports.top_products_sql(spark, "golden_sales", k)) == _t(reports.top_products(golden, k))
    assert _t(reports.revenue_by_product_sql(spark, "golden_sales")) == _t(reports.revenue_by_product(golden))


def test_header_only_and_headerless_files(spark):
    header = "OrderID,ProductID,ProductName,Amount,Price,Discount"
    versions = spark.createDataFrame(
        [
            ("a.csv", datetime.datetime(2022, 1, 3), header + "\n"),
            ("b.csv", datetime.datetime(2022, 1, 3), "120210105060000,1,Tea,2,20000,0\n120210105060001,1,Tea,2,20000,0"),
        ],
        "file_name string, arrived_at timestamp_ntz, body string",
    )
    got = version_lines(versions).groupBy("file_name").count().collect()
    assert {r.file_name: r["count"] for r in got} == {"b.csv": 2}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
