"""Session and working folders.

Jobs that store reports, tables or streaming checkpoints write under the shared
folder the cluster names in ``spark.checkpoint.dir``; each run takes a fresh
sub-folder, so nothing another run made is touched. The library never falls
back to a machine-local temporary folder.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of one job."""
    return f"{shared_root(spark)}/tillflow/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` use the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def build_session(app_name: str = "tillflow", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, ANSI arithmetic,
    adaptive execution with skew-join splitting, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    return spark
