"""Tables that only grow, one load at a time.

A load is what one batch of a stream, or one merge, adds. Its rows lie in folders of
their own (``<table>/load=<name>``), and its file versions are listed last, in
``versions/load=<name>``: only then do its rows count. So a load that was interrupted is
written again under its name, and a version that is listed is never taken twice,
whichever stream brings it.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

VERSIONS_SCHEMA = (
    T.StructType().add("source_file", "string").add("arrived_at", "timestamp_ntz").add("replaces", "boolean").add("load", "string")
)


def exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one while nothing was written."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every file version taken in: ``source_file``, ``arrived_at``, whether its name was
    known before (``replaces``), and its ``load``."""
    return stored_rows(spark, f"{root}/versions", VERSIONS_SCHEMA)


def loaded_rows(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished loads of ``table``. Only the names of the loads are sent to the
    rows: shuffled by load, all rows of a large load would meet in one task."""
    rows = stored_rows(spark, f"{root}/{table}", T.StructType([*schema.fields, VERSIONS_SCHEMA["load"]]))
    finished = file_versions(spark, root).select("load").distinct()
    return rows.join(F.broadcast(finished), "load", "left_semi").drop("load")


def _finished(spark: SparkSession, root: str, names: str = "*") -> int:
    """How many finished loads have a name like ``names``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/versions/load={names}")
    return len(pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or [])


def only_own_loads(spark: SparkSession, root: str, load: str) -> bool:
    """Whether all finished loads are earlier batches of the stream that brings ``load``
    (``<stream>-<batch>``). A stream brings each file once, so none of its files is known then."""
    stream = load.rpartition("-")[0]
    return not _finished(spark, root, load) and _finished(spark, root) == _finished(spark, root, f"{stream}-*")


def unseen(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """``source_file`` and ``arrived_at`` of the delivered versions that no load has taken."""
    return delivered(deliveries).join(file_versions(spark, root), ["source_file", "arrived_at"], "left_anti")


def delivered(deliveries: DataFrame) -> DataFrame:
    """``source_file`` and ``arrived_at`` of the delivered versions."""
    return deliveries.select(F.col("file_name").alias("source_file"), "arrived_at").distinct()


def add_load(root: str, load: str, tables: dict[str, DataFrame], versions: DataFrame) -> int:
    """Write the rows of one load to each of ``tables``, by month where they have one, and return
    how many file versions it has."""
    for table, rows in tables.items():
        month = [c for c in ("year_month",) if c in rows.columns]
        writer = rows.hint("rebalance", *month).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*month).parquet(f"{root}/{table}/load={load}")
    listed = Observation()
    versions = versions.observe(listed, F.count(F.lit(1)).alias("count"))
    versions.write.mode("overwrite").parquet(f"{root}/versions/load={load}")
    return listed.get["count"]


def stream_identity(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that a stream keeps in its checkpoint for life; None before its first start."""
    kept = f"{checkpoint}/metadata"
    return spark.read.json(kept).first()["id"] if exists(spark, kept) else None
