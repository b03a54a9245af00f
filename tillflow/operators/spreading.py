"""Deal rows over partitions: small tables before they are expanded, sales lines before they are compared."""

from pyspark.sql import DataFrame, functions as F

#: Rows that share a key are joined in tasks of about this many.
COMMON = 10_000


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt over as many partitions as shuffles have. With a stated number,
    adaptive execution does not merge them again for being small."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def distinct_lines(lines: DataFrame, file: list[str], count: str | None = None) -> DataFrame:
    """The distinct rows of ``lines``; ``count`` names a column for how often each occurs.

    Lines are dealt by ``file`` (the columns that name it) and the hour in their order id. So
    the lines of a file stay side by side, where they compress well, a file of many hours is
    still spread, and no task collects rows in memory before they are dealt.
    """
    dealt = spread(lines.withColumn("_hour", F.call_function("div", "order_id", F.lit(10_000))), *file, "_hour")
    found = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias(count)) if count else dealt.distinct()
    return found.drop("_hour")


def spread_join(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """``rows`` joined with ``keys``, which holds each key once and in ``n_rows`` how many rows have it.

    The rows of a very common key would all meet in one task. They are dealt over lanes, and each
    lane gets a copy of the key. Only common keys are sent to the rows beforehand: few, as each
    stands for many rows.
    """
    last = F.call_function("div", "n_rows", F.lit(COMMON))
    common = keys.select(*on, last.alias("_last")).where("_last > 0")
    lane = F.when(F.col("_last") > 0, F.pmod(F.xxhash64(*rows.columns), F.col("_last") + 1)).otherwise(0)
    dealt = rows.join(F.broadcast(common), [*on], "left").withColumn("_lane", lane).drop("_last")
    copies = keys.withColumn("_lane", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("n_rows")
    return dealt.join(copies, [*on, "_lane"]).drop("_lane")
