"""Top-k, overall and within groups.

The overall top-k keeps ``orderBy`` and ``limit`` adjacent, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge, so no full sort or single-partition shuffle happens.
Top-k within groups ranks with ``row_number`` over a window partitioned by the
group; Spark pushes the rank limit below the shuffle (window group limit), so
each task ships at most k rows per group.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillflow.functions.names import valid_k


def product_order(total: str) -> list[Column]:
    """Report order: total descending, then product_id, then product_name, nulls last."""
    return [
        F.col(total).desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """At most k rows in the given order; ties at the cut are decided by the order."""
    return df.orderBy(*order).limit(valid_k(k))


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group, numbered 1..k in the given order."""
    k = valid_k(k)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
