"""Answers must not depend on how the input is partitioned."""

import pytest

from tillflow.plans import quality, reports
from tillflow.sources import tables


@pytest.mark.parametrize(
    "query",
    [
        lambda s: reports.top_products(s, 5),
        lambda s: reports.revenue_by_product(s),
        lambda s: reports.revenue_by_shop(s, 202101),
        lambda s: quality.duplicate_files(s),
    ],
)
def test_same_answer_for_any_partitioning(spark, odd, query):
    sales = tables.pos_lines(spark, odd)
    one = sorted((tuple(r) for r in query(sales.coalesce(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in query(sales.repartition(13)).collect()), key=repr)
    assert one == many
