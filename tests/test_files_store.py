import csv
import datetime
import os

import pytest

from tillflow import jobs
from tillflow.plans import  reports
from tillflow.sources import tables
from tests.oracle import assert_matches, rows_of


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_roundtrip_is_exact(spark, request, data, scratch):
    d = request.getfixturevalue(data)
    report = reports.revenue_per_product(tables.pos_lines(spark, d))
    got = jobs.csv_report_roundtrip(spark, d, out=os.path.join(scratch, "r"))
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(report), key=repr)
    assert_matches(got, d, reports.REVENUE_PER_PRODUCT_DUCKDB)
