"""Read shop-hour sales CSV files.

Two ways, as the tills' files come:

* by header: every file's first line must be the sales header, so a file whose
  header differs fails the read instead of being read silently;
* by position: files with or without a header line are both read, and a header
  line is never data.

Fields are read as text and typed afterwards (``functions.lines``), so a bad
value in one column is null in that column only, whichever columns a query
selects. Types are declared, never inferred; ``infer_column_types`` states what
inference would give, column by column, with one aggregation.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.functions.lines import DECIMAL_TEXT, INTEGER_TEXT, parse_line_fields
from tillflow.schema import SALES_FILE_COLUMNS, SALES_HEADER
from tillflow.sources.landing import clean_lines, decoded_file_name


def _file_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """``lines`` (split at LF only, without byte-order mark, trailing CRs and empty
    lines) and ``source_file`` of every file. Till files hold one hour, so a file is
    one row."""
    files = spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", glob).load(path)
    return files.select(clean_lines(F.col("value")).alias("_lines"), decoded_file_name().alias("source_file"))


def _headed_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Data lines of files whose first line must be exactly the sales header."""
    files = _file_lines(spark, path, glob)
    header = F.try_element_at("_lines", F.lit(1))
    wrong = F.raise_error(F.concat(F.lit("not a sales file header in "), "source_file")).cast("array<string>")
    data = F.when(header == SALES_HEADER, F.slice("_lines", 2, 1 << 30)).otherwise(wrong)
    return files.select(F.explode(data).alias("_line"), "source_file")


def read_sales_headed(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Headed sales files under ``path``; a file with another first line is an error."""
    return _headed_lines(spark, path, glob).select(*parse_line_fields(F.col("_line")), "source_file")


def read_sales_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Sales files under ``path`` read by column position, with or without a header.

    Empty lines are skipped and any line equal to the header is dropped; every
    other line is data.
    """
    lines = _file_lines(spark, path, glob).select(F.explode("_lines").alias("_line"), "source_file")
    return lines.where(F.col("_line") != SALES_HEADER).select(*parse_line_fields(F.col("_line")), "source_file")


def _fits(text, lo: int, hi: int):
    v = F.trim(text).try_cast("decimal(38,0)")
    return text.rlike(INTEGER_TEXT) & v.isNotNull() & (v >= F.lit(lo)) & (v <= F.lit(hi))


def infer_column_types(raw: DataFrame, columns: list[str] = SALES_FILE_COLUMNS) -> DataFrame:
    """For text columns, the first of int, bigint, double, string that fits every
    non-empty value; a column without values is string."""
    aggs = []
    for c in columns:
        v = F.col(c)
        present = v.isNotNull() & (v != "")
        aggs += [
            F.count(F.when(present, True)).alias(f"{c}__n"),
            F.count(F.when(present & ~_fits(v, -(2**31), 2**31 - 1), True)).alias(f"{c}__not_int"),
            F.count(F.when(present & ~_fits(v, -(2**63), 2**63 - 1), True)).alias(f"{c}__not_bigint"),
            F.count(F.when(present & ~v.rlike(DECIMAL_TEXT), True)).alias(f"{c}__not_double"),
        ]
    counts = raw.agg(*aggs)
    per_col = []
    for pos, c in enumerate(columns, start=1):
        t = (
            F.when(F.col(f"{c}__n") == 0, "string")
            .when(F.col(f"{c}__not_int") == 0, "int")
            .when(F.col(f"{c}__not_bigint") == 0, "bigint")
            .when(F.col(f"{c}__not_double") == 0, "double")
            .otherwise("string")
        )
        per_col.append(F.struct(F.lit(c).alias("column_name"), F.lit(pos).alias("position"), t.alias("inferred_type")))
    return counts.select(F.explode(F.array(*per_col)).alias("_c")).select("_c.*")


def read_sales_text_columns(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Headed sales files with every column kept as text (checked header, no typing)."""
    fields = F.split("_line", ",", -1)
    return _headed_lines(spark, path, glob).select(
        *[F.get(fields, i).alias(name) for i, name in enumerate(SALES_FILE_COLUMNS)]
    )
