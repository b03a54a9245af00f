"""Data quality of the sales store: rule violations, quarantine, duplicates,
name and price drift, late and inconsistent files, sequence gaps.

Everything is an aggregation or a per-row test. Comparisons with the catalogue
join the small products table behind a size check. Duplicate files are found
by an order-independent fingerprint of each file's lines, so files are grouped
by a key instead of being compared pair by pair.
"""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from tillflow.functions.money import line_revenue
from tillflow.functions.names import file_hour, file_shop
from tillflow.functions.order_ids import decodable, decoded_sale_hour, decoded_shop, decoded_year_month
from tillflow.operators.spreading import distinct_lines
from tillflow.schema import LINE_COLUMNS, SHOP_FACTOR, STORE_COLUMNS


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def missing_value():
    """Any of the six line fields is null."""
    return _any_null(LINE_COLUMNS)


def undecodable_id():
    """The order id is present but shorter than 15 digits or names no real hour."""
    return F.col("order_id").isNotNull() & (
        (F.col("order_id") < F.lit(SHOP_FACTOR)) | decoded_sale_hour().isNull()
    )


def quarantine_reason():
    """The first rule a line breaks, or null for a clean line."""
    return F.when(missing_value(), F.lit("missing_value")).when(undecodable_id(), F.lit("undecodable_id"))


def validate_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines breaking each rule; all four rules are always listed."""
    catalogue = products.select("product_id", F.col("list_price"), F.lit(True).alias("_known"))
    rows = sales.join(catalogue, "product_id", "left")
    counts = rows.agg(
        F.count(F.when(missing_value(), True)).alias("missing_value"),
        F.count(F.when(undecodable_id(), True)).alias("undecodable_id"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_known").isNull(), True)).alias("unknown_product"),
        F.count(
            F.when(F.col("price").isNotNull() & F.col("_known") & (F.col("price") != F.col("list_price")), True)
        ).alias("price_off_list"),
    )
    return counts.unpivot([], ["missing_value", "undecodable_id", "unknown_product", "price_off_list"], "rule", "rows")


def split_quarantine(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, bad lines with their first reason). Together they are the input."""
    tagged = sales.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return clean, bad


def duplicate_lines(sales: DataFrame) -> DataFrame:
    """Groups of lines identical in all eight columns, with at least two copies."""
    return distinct_lines(sales.select(*STORE_COLUMNS), ["source_file"], "copies").filter(F.col("copies") >= 2)


def dedupe_lines(sales: DataFrame) -> DataFrame:
    """One copy of every distinct line (all eight columns, nulls equal)."""
    return distinct_lines(sales.select(*STORE_COLUMNS), ["source_file"])


def _line_hash(seed: str):
    # null flags keep (null, 5) and (5, null) apart
    flags = [F.col(c).isNull() for c in LINE_COLUMNS]
    return F.xxhash64(F.lit(seed), *flags, *[F.col(c) for c in LINE_COLUMNS]).cast("decimal(20,0)")


def file_fingerprints(sales: DataFrame) -> DataFrame:
    """Per source file: its line count and two independent order-free hash sums of its lines.

    Files with equal multisets of lines have equal fingerprints; unequal ones
    collide with negligible probability (two 64-bit sums plus the count).
    """
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_line_hash("content-a")).alias("_h1"),
        F.sum(_line_hash("content-b")).alias("_h2"),
    )


def duplicate_files(sales: DataFrame) -> DataFrame:
    """Files whose lines equal another file's, each pointing at the smallest name of its group."""
    prints = file_fingerprints(sales)
    key = ["lines", "_h1", "_h2"]
    groups = prints.groupBy(*key).agg(
        F.min("source_file").alias("duplicate_of"), F.count(F.lit(1)).alias("_files")
    ).filter(F.col("_files") >= 2)
    return (
        prints.join(groups, key)
        .filter(F.col("source_file") != F.col("duplicate_of"))
        .select("source_file", "duplicate_of", "lines")
    )


@F.pandas_udf(T.StringType())
def cleaned_name(names: pd.Series) -> pd.Series:
    """NFC-normalised, trimmed, lower-cased name; used only on distinct spellings."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def product_name_variants(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Spellings of product names that differ from the catalogue name of their id."""
    spellings = (
        sales.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    catalogue = products.select("product_id", F.col("product_name").alias("catalogue_name"))
    variants = spellings.join(catalogue, "product_id").filter(F.col("product_name") != F.col("catalogue_name"))
    same = cleaned_name(F.col("product_name")) == cleaned_name(F.col("catalogue_name"))
    return variants.select("product_id", "product_name", "catalogue_name", "lines", same.alias("same_after_cleanup"))


def price_mismatch_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose unit price differs from the catalogue list price (known products only)."""
    catalogue = products.select("product_id", "list_price")
    return (
        sales.filter(F.col("price").isNotNull())
        .join(catalogue, "product_id")
        .filter(F.col("price") != F.col("list_price"))
        .select("order_id", "product_id", "price", "list_price", "source_file")
    )


def retired_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines dated before their product's launch or after its retirement."""
    catalogue = products.select("product_id", "launched_on", "retired_on")
    rows = sales.withColumn("sale_hour", decoded_sale_hour()).filter(F.col("sale_hour").isNotNull())
    day = F.to_date("sale_hour")
    return (
        rows.join(catalogue, "product_id")
        .filter((day < F.col("launched_on")) | (F.col("retired_on").isNotNull() & (day > F.col("retired_on"))))
        .select("order_id", "product_id", "sale_hour", "source_file")
    )


def file_hour_from_name(sales: DataFrame) -> DataFrame:
    """Shop and hour named by each distinct source file."""
    return file_slots(sales)


def file_slots(sales: DataFrame) -> DataFrame:
    """Shop and hour named by each distinct source file (null where the name has none).

    File names repeat on every line of a file, so they are parsed once per file
    after a partially aggregated distinct, instead of once per line. (A filter on
    the parsed values here would be pushed below the distinct by the optimizer.)
    """
    return (
        sales.select("source_file")
        .distinct()
        .select("source_file", file_shop().alias("file_shop"), file_hour().alias("file_hour"))
    )


def order_file_mismatch(sales: DataFrame) -> DataFrame:
    """Lines whose order id names another shop or hour than the file they came in."""
    # Most files begin with the shop and hour that the digits of their ids spell out. Only
    # the other lines have both parsed, each where it is, so no line moves.
    digits = F.col("order_id").cast("string")
    part = lambda start, length: F.substring(digits, start, length)
    expected = F.concat(F.lit("Shop-"), decoded_shop().cast("string"), F.lit("-"), part(-14, 8), F.lit("-"), part(-6, 2))
    others = sales.filter(decodable() & ~F.col("source_file").startswith(expected))
    differs = (F.col("shop_id") != F.col("file_shop")) | (F.col("sale_hour") != F.col("file_hour"))
    return others.select(
        "source_file",
        "order_id",
        file_shop().alias("file_shop"),
        file_hour().alias("file_hour"),
        decoded_shop().alias("shop_id"),
        decoded_sale_hour().alias("sale_hour"),
    ).filter(differs & F.col("file_shop").isNotNull() & F.col("file_hour").isNotNull() & F.col("sale_hour").isNotNull())


def late_files(sales: DataFrame, max_delay_minutes: int = 1440) -> DataFrame:
    """Files first loaded more than a day after their sales hour ended."""
    first = sales.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    # no separate "file_hour is not null" filter: Spark would push it below the
    # aggregation and parse the name on every line; a null hour gives a null delay
    delay = F.expr("timestampdiff(MINUTE, file_hour + INTERVAL 1 HOUR, loaded_at)")
    return (
        first.withColumn("file_hour", file_hour())
        .withColumn("delay_minutes", delay.cast("long"))
        .filter(F.col("delay_minutes") > max_delay_minutes)
        .select("source_file", "file_hour", "loaded_at", "delay_minutes")
    )


def late_delivery_by_shop(sales: DataFrame, max_delay_minutes: int = 1440) -> DataFrame:
    """Per shop and month of the file's hour: files, and files and lines first loaded
    more than ``max_delay_minutes`` after their hour ended; shows which tills upload late.

    Shop and hour come from the file name (files without one are skipped); each
    file is aggregated once, then files are rolled up per shop and month.
    """
    per_file = sales.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("lines")
    )
    named = per_file.withColumns({"file_shop": file_shop(), "file_hour": file_hour()})
    delay = F.expr("timestampdiff(MINUTE, file_hour + INTERVAL 1 HOUR, loaded_at)")
    # the test also reads loaded_at, an aggregate output, so the name parsing it
    # contains stays above the per-file aggregation
    late = F.when(F.col("file_shop").isNotNull() & F.col("file_hour").isNotNull(), delay > max_delay_minutes)
    rows = named.withColumn("_late", late).filter(F.col("_late").isNotNull())
    month = (F.year("file_hour") * 100 + F.month("file_hour")).cast("int")
    return rows.groupBy(F.col("file_shop").alias("shop_id"), month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_late"), True)).alias("late_files"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("lines"))), F.lit(0)).alias("late_lines"),
    )


def sequence_gaps(sales: DataFrame) -> DataFrame:
    """Files whose sequence numbers have holes: max_seq + 1 minus the distinct numbers."""
    seq = F.when(F.col("order_id") >= F.lit(SHOP_FACTOR), F.pmod(F.col("order_id"), F.lit(10000)))
    per_file = sales.withColumn("_seq", seq.cast("int")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("_seq").alias("max_seq"),
        F.count_distinct("_seq").alias("_distinct"),
    )
    missing = (F.col("max_seq") + 1 - F.col("_distinct")).cast("int")
    return (
        per_file.filter(F.col("max_seq").isNotNull())
        .withColumn("missing", missing)
        .filter(F.col("missing") > 0)
        .select("source_file", "lines", "max_seq", "missing")
    )


def late_line_impact(sales: DataFrame) -> DataFrame:
    """Per valid month: lines, and lines and revenue loaded after the month had closed."""
    ym = F.col("year_month") if "year_month" in sales.columns else decoded_year_month()
    rows = sales.withColumn("_ym", ym).filter(
        (F.pmod(F.col("_ym"), F.lit(100)) >= 1) & (F.pmod(F.col("_ym"), F.lit(100)) <= 12)
    )
    month_start = F.make_date(
        F.call_function("div", F.col("_ym"), F.lit(100)).cast("int"), F.pmod(F.col("_ym"), F.lit(100)), F.lit(1)
    )
    closes = F.add_months(month_start, 1).cast("timestamp_ntz")
    late = F.col("loaded_at") >= closes
    return rows.groupBy(F.col("_ym").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, True)).alias("late_lines"),
        F.sum(F.when(late, line_revenue())).alias("late_revenue"),
    )


_SH = "try_strptime(lpad(CAST((order_id // 10000) % 10000000000 AS VARCHAR), 10, '0'), '%Y%m%d%H')"
_SH_OK = f"CASE WHEN order_id >= 100000000000000 THEN {_SH} END"
_PAT = "'Shop-([0-9]+)-([0-9]{8})-([0-9]{2})'"
_FSHOP = f"TRY_CAST(NULLIF(regexp_extract(source_file, {_PAT}, 1), '') AS INTEGER)"
_FHOUR = (
    f"try_strptime(NULLIF(regexp_extract(source_file, {_PAT}, 2) || regexp_extract(source_file, {_PAT}, 3), ''),"
    " '%Y%m%d%H')"
)
_MISSING = (
    "(order_id IS NULL OR product_id IS NULL OR product_name IS NULL OR amount IS NULL OR price IS NULL"
    " OR discount IS NULL)"
)
_UNDECODABLE = f"(order_id IS NOT NULL AND (order_id < 100000000000000 OR {_SH} IS NULL))"

VALIDATE_LINES_DUCKDB = f"""
SELECT 'missing_value' AS rule, COUNT(*) FILTER (WHERE {_MISSING}) AS rows FROM pos_lines
UNION ALL SELECT 'undecodable_id', COUNT(*) FILTER (WHERE {_UNDECODABLE}) FROM pos_lines
UNION ALL SELECT 'unknown_product', COUNT(*) FROM pos_lines l
  WHERE l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'price_off_list', COUNT(*) FROM pos_lines l JOIN products p ON p.product_id = l.product_id
  WHERE l.price IS NOT NULL AND l.price <> p.list_price
"""

QUARANTINE_BAD_LINES_DUCKDB = f"""
SELECT *, CASE WHEN {_MISSING} THEN 'missing_value' ELSE 'undecodable_id' END AS reason
FROM pos_lines WHERE {_MISSING} OR {_UNDECODABLE}
"""

DUPLICATE_LINES_DUCKDB = """
SELECT order_id, product_id, product_name, amount, price, discount, source_file, loaded_at, COUNT(*) AS copies
FROM pos_lines GROUP BY ALL HAVING COUNT(*) >= 2
"""

DEDUPE_LINES_DUCKDB = "SELECT DISTINCT * FROM pos_lines"

DUPLICATE_FILES_DUCKDB = """
WITH c AS (
  SELECT source_file, COUNT(*) AS lines,
         list(row(order_id, product_id, product_name, amount, price, discount)
              ORDER BY order_id, product_id, product_name, amount, price, discount) AS content
  FROM pos_lines GROUP BY source_file),
g AS (SELECT content, MIN(source_file) AS duplicate_of, COUNT(*) AS n FROM c GROUP BY content)
SELECT c.source_file, g.duplicate_of, c.lines FROM c JOIN g ON c.content = g.content
WHERE g.n >= 2 AND c.source_file <> g.duplicate_of
"""

PRODUCT_NAME_VARIANTS_DUCKDB = """
SELECT l.product_id, l.product_name, p.product_name AS catalogue_name, COUNT(*) AS lines,
       lower(trim(nfc_normalize(l.product_name))) = lower(trim(nfc_normalize(p.product_name))) AS same_after_cleanup
FROM pos_lines l JOIN products p ON p.product_id = l.product_id
WHERE l.product_name IS NOT NULL AND l.product_name <> p.product_name
GROUP BY l.product_id, l.product_name, p.product_name
"""

PRICE_MISMATCH_LINES_DUCKDB = """
SELECT l.order_id, l.product_id, l.price, p.list_price, l.source_file
FROM pos_lines l JOIN products p ON p.product_id = l.product_id
WHERE l.price IS NOT NULL AND l.price <> p.list_price
"""

RETIRED_PRODUCT_SALES_DUCKDB = f"""
SELECT order_id, product_id, sale_hour, source_file FROM (
  SELECT l.*, {_SH_OK} AS sale_hour, p.launched_on, p.retired_on
  FROM pos_lines l JOIN products p ON p.product_id = l.product_id)
WHERE sale_hour IS NOT NULL
  AND (CAST(sale_hour AS DATE) < launched_on OR (retired_on IS NOT NULL AND CAST(sale_hour AS DATE) > retired_on))
"""

FILE_HOUR_FROM_NAME_DUCKDB = f"""
SELECT source_file, {_FSHOP} AS file_shop, {_FHOUR} AS file_hour
FROM (SELECT DISTINCT source_file FROM pos_lines)
"""

ORDER_FILE_MISMATCH_DUCKDB = f"""
SELECT source_file, order_id, file_shop, file_hour, shop_id, sale_hour FROM (
  SELECT source_file, order_id, {_FSHOP} AS file_shop, {_FHOUR} AS file_hour,
         CASE WHEN order_id >= 100000000000000 THEN order_id // 100000000000000 END AS shop_id,
         {_SH_OK} AS sale_hour
  FROM pos_lines)
WHERE file_shop IS NOT NULL AND file_hour IS NOT NULL AND shop_id IS NOT NULL AND sale_hour IS NOT NULL
  AND (shop_id <> file_shop OR sale_hour <> file_hour)
"""

LATE_FILES_DUCKDB = f"""
SELECT source_file, file_hour, loaded_at,
       CAST(floor(epoch(loaded_at - (file_hour + INTERVAL 1 HOUR)) / 60) AS BIGINT) AS delay_minutes
FROM (SELECT source_file, MIN(loaded_at) AS loaded_at, {_FHOUR} AS file_hour FROM pos_lines GROUP BY source_file)
WHERE file_hour IS NOT NULL AND floor(epoch(loaded_at - (file_hour + INTERVAL 1 HOUR)) / 60) > 1440
"""

LATE_DELIVERY_BY_SHOP_DUCKDB = f"""
WITH f AS (SELECT source_file, MIN(loaded_at) AS loaded_at, COUNT(*) AS lines, {_FSHOP} AS file_shop,
                  {_FHOUR} AS file_hour
           FROM pos_lines GROUP BY source_file),
n AS (SELECT *, floor(epoch(loaded_at - (file_hour + INTERVAL 1 HOUR)) / 60) > 1440 AS late
      FROM f WHERE file_shop IS NOT NULL AND file_hour IS NOT NULL)
SELECT file_shop AS shop_id, CAST(year(file_hour) * 100 + month(file_hour) AS INTEGER) AS year_month,
       COUNT(*) AS files, COUNT(*) FILTER (WHERE late) AS late_files,
       CAST(coalesce(SUM(lines) FILTER (WHERE late), 0) AS BIGINT) AS late_lines
FROM n GROUP BY 1, 2
"""

SEQUENCE_GAPS_DUCKDB = """
SELECT source_file, lines, max_seq, missing FROM (
  SELECT source_file, COUNT(*) AS lines,
         CAST(MAX(CASE WHEN order_id >= 100000000000000 THEN order_id % 10000 END) AS INTEGER) AS max_seq,
         CAST(MAX(CASE WHEN order_id >= 100000000000000 THEN order_id % 10000 END) + 1
              - COUNT(DISTINCT CASE WHEN order_id >= 100000000000000 THEN order_id % 10000 END) AS INTEGER) AS missing
  FROM pos_lines GROUP BY source_file)
WHERE max_seq IS NOT NULL AND missing > 0
"""

LATE_LINE_IMPACT_DUCKDB = """
WITH r AS (SELECT *, CAST((order_id // 100000000) % 1000000 AS INTEGER) AS ym, amount * price - discount AS rev
           FROM pos_lines WHERE order_id >= 100000000000000 AND (order_id // 100000000) % 100 BETWEEN 1 AND 12),
     t AS (SELECT *, loaded_at >= make_timestamp(ym // 100, ym % 100, 1, 0, 0, 0) + INTERVAL 1 MONTH AS late FROM r)
SELECT ym AS year_month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE late) AS late_lines,
       CAST(SUM(rev) FILTER (WHERE late) AS BIGINT) AS late_revenue
FROM t GROUP BY ym
"""
