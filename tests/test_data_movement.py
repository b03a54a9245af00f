"""How often sales lines are moved or held in memory, read off the plans."""

import datetime

import pytest

from tillflow.plans import  quality
from tillflow.schema import STORE_SCHEMA

SHUFFLE = "Exchange hashpartitioning"


def plan(found) -> str:
    return found._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up lines: one twice, one in the file of another hour, one without an order id."""
    at, name = datetime.datetime(2021, 1, 5, 8), "Shop-7-20210105-06.csv"
    first, other = 7 * 10**14 + 20210105060001, 7 * 10**14 + 20210105070001
    rows = [(i, 1, "Tea", 2, 10, 0, name, at) for i in (first, first, other, None)]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_lines_stay_where_they_are_to_be_compared_with_their_file(sales):
    found = quality.order_file_mismatch(sales)
    assert "Exchange" not in plan(found)
    assert [r["order_id"] % 10**14 for r in found.collect()] == [20210105070001]
