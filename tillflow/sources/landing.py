"""File versions in the landing directory, and the sales lines inside them.

Layout: deliveries land in one folder per arrival day, each file prefixed with
its arrival time:
``<landing>/arrived_on=<yyyy-MM-dd>/<yyyyMMdd'T'HHmmss.SSSSSS>__<file name>``.
A file delivered again under the same name is a new path, so it is never
confused with the earlier version, and the number of folders to list grows with
days, not with files. Only names ending in ``.csv`` are sales files; notes,
``.tmp`` partial copies and lock files are ignored.

A file body is turned into lines with array functions on the row that holds
it, so parsing needs no shuffle: lines split at LF, a trailing CR, a leading
byte-order mark and empty lines are dropped, and a first line equal to the
header is the header, not data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.functions.lines import line_field_values, parse_line_fields
from tillflow.schema import SALES_HEADER

SALES_GLOB = "*.csv"
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
ARRIVAL_PYTHON = "%Y%m%dT%H%M%S.%f"
ARRIVAL_PREFIX = r"^([0-9]{8}T[0-9]{6}\.[0-9]{6})__(.*)$"
_LANDING_SCHEMA = "value string, arrived_on string"


def landed_path(landing_dir: str, file_name: str, arrived_at) -> str:
    """Where a delivery of ``file_name`` arriving at ``arrived_at`` (a datetime) is placed."""
    day = arrived_at.strftime("%Y-%m-%d")
    return f"{landing_dir}/arrived_on={day}/{arrived_at.strftime(ARRIVAL_PYTHON)}__{file_name}"


def is_sales_file(name: Column) -> Column:
    return name.endswith(".csv")


def decoded_file_name() -> Column:
    """The file's own name from the scan metadata (which is URL-encoded)."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def _versions(df: DataFrame) -> DataFrame:
    landed = decoded_file_name()
    return df.select(
        F.regexp_extract(landed, ARRIVAL_PREFIX, 2).alias("file_name"),
        F.to_timestamp_ntz(F.regexp_extract(landed, ARRIVAL_PREFIX, 1), F.lit(ARRIVAL_FORMAT)).alias("arrived_at"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"),
    )


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files: int | None = None,
    max_bytes: int | str | None = None,
    archive: str | None = None,
    glob: str = SALES_GLOB,
) -> DataFrame:
    """The landing directory as a stream of file versions, with a declared schema.

    No version is skipped for an old modification time (``maxFileAge`` is a
    century, so it reaches back past files dated 1970). ``max_files`` or ``max_bytes`` bounds a
    micro-batch. Files go to the folder ``archive``, if given, once the batch after theirs
    begins, so that the landing directory stays quick to list.
    """
    options = {
        "wholetext": "true",
        "pathGlobFilter": glob,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": max_files,
        "maxBytesPerTrigger": max_bytes,
        "cleanSource": "archive" if archive else None,
        "sourceArchiveDir": archive,
    }
    given = {name: str(value) for name, value in options.items() if value is not None}
    return _versions(spark.readStream.format("text").options(**given).schema(_LANDING_SCHEMA).load(landing_dir))


def clean_lines(body: Column) -> Column:
    """Non-empty lines of a body, without a leading byte-order mark or trailing CRs."""
    text = F.regexp_replace(body, "^﻿", "")
    lines = F.transform(F.split(text, "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))
    return F.filter(lines, lambda x: x != "")


def with_line_arrays(versions: DataFrame) -> DataFrame:
    """Add ``_lines`` (clean lines) and ``has_header`` (first line is the header)."""
    lines = clean_lines(F.col("body"))
    return versions.withColumn("_lines", lines).withColumn(
        "has_header", F.coalesce(F.try_element_at(F.col("_lines"), F.lit(1)) == F.lit(SALES_HEADER), F.lit(False))
    )


def version_lines(versions: DataFrame) -> DataFrame:
    """One row per data line of each version: the six typed fields, the version's
    other columns (without the body) and ``line_no`` (1-based among clean lines)."""
    keep = [c for c in versions.columns if c != "body"]
    arr = with_line_arrays(versions)
    exploded = arr.select(*keep, "has_header", F.posexplode("_lines").alias("_pos", "_line"))
    exploded = exploded.filter(~(F.col("has_header") & (F.col("_pos") == 0)))
    return exploded.select(*keep, (F.col("_pos") + 1).alias("line_no"), *parse_line_fields(F.col("_line")))


def version_summary(versions: DataFrame) -> DataFrame:
    """Per version: has_header, data_lines and bad_lines (lines with any null field)."""
    keep = [c for c in versions.columns if c != "body"]
    arr = with_line_arrays(versions)
    data = F.when(F.col("has_header"), F.slice("_lines", 2, 1 << 30)).otherwise(F.col("_lines"))

    def bad(line):
        cond = F.lit(False)
        for value in line_field_values(line):
            cond = cond | value.isNull()
        return cond

    return arr.select(
        *keep,
        "has_header",
        F.size(data).cast("long").alias("data_lines"),
        F.size(F.filter(data, bad)).cast("long").alias("bad_lines"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The version with the greatest arrived_at of each file name."""
    cols = [c for c in versions.columns if c != "file_name"]
    latest = versions.groupBy("file_name").agg(F.max_by(F.struct(*cols), F.col("arrived_at")).alias("_v"))
    return latest.select("file_name", *[F.col(f"_v.{c}").alias(c) for c in cols])
