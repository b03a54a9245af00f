import random

from pyspark.sql import functions as F
from tillflow.operators.topk import top_k_per_group


def test_top_k_per_group_orders_and_cuts(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 1, None), ("b", 2, 1)], "g string, id long, v long"
    )
    got = top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], 2)
    assert sorted((r.g, r.rank, r.id) for r in got.collect()) == [("a", 1, 3), ("a", 2, 1), ("b", 1, 2), ("b", 2, 1)]
