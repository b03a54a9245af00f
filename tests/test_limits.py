"""Catalogues, counts and ids of unusual size, and shops with a short history."""

import datetime

from tillflow.plans import  reports

SHOPS = "shop_id long, open_hour int, close_hour int, opened_on date, closed_on date"
SALES = "order_id long, product_id long, product_name string, amount long, price long, discount long"


def test_legacy_shop_rule_takes_negative_ids(spark):
    # made-up damaged id: a minus sign where the shop should be
    sales = spark.createDataFrame([(-20210105060000, 1, "Tea", 1, 10, 0), (-2021010506, 1, "Tea", 1, 10, 0)], SALES)
    assert reports.revenue_by_shop(sales, 202101, "fixed_offset").count() <= 1
