"""Carry a caller's columns through an operator without name clashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.config import fresh_dir


def packed(docs: DataFrame) -> DataFrame:
    """One struct column ``doc`` holding every column, so that an operator can
    add columns of its own whatever the caller's are called."""
    return docs.select(F.struct("*").alias("doc"))


def unpacked(frame: DataFrame, **added: Column) -> DataFrame:
    """The columns inside ``doc`` again, with ``added`` replacing or following them."""
    kept = [f.name for f in frame.schema["doc"].dataType.fields]
    lower = {name.lower(): value for name, value in added.items()}
    held = {name.lower() for name in kept}
    return frame.select(
        *[lower.get(name.lower(), F.col("doc").getField(name)).alias(name) for name in kept],
        *[value.alias(name) for name, value in added.items() if name.lower() not in held],
    )


def with_fields(fields: list[T.StructField], added: str) -> T.StructType:
    """A schema of ``fields`` and of those that ``added`` declares in SQL."""
    return T.StructType([*fields, *T.StructType.fromDDL(added).fields])


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again. Like a checkpoint it cuts
    the lineage, but compressed columns take a fraction of the disk."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_by(frame: DataFrame, name: str, column: str) -> DataFrame:
    """As :func:`stored`, in as many parts as shuffles have, by ``column``: grouping by it later
    moves no row again."""
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    table = f"{name}_{path[-32:]}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.write.format("parquet").option("compression", "zstd").option("path", path)
    writer.bucketBy(parts, column).saveAsTable(table)
    return spark.table(table)
