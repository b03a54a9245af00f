import shutil

import pytest

from tillflow.plans import loads


def test_rows_of_a_large_load_are_not_shuffled_by_load(spark, scratch):
    rows = spark.range(100).selectExpr("id n")
    names = spark.sql("select 'a.csv' source_file, timestamp_ntz'2021-01-01 06:00:00' arrived_at, false replaces")
    loads.add_load(scratch, "one", {"rows": rows}, names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = loads.loaded_rows(spark, scratch, "rows", rows.schema)
        assert found.count() == 100
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
