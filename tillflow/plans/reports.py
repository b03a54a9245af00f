"""The four published reports and their SQL twins.

* top products by units, over the whole store or within one month;
* revenue per product over the whole store;
* revenue per shop within one month, shops in numeric order.

Products are grouped by the exact pair (product_id, product_name): one id typed
under two spellings makes two groups. Sums skip nulls; a group of only nulls
sums to null. The month is decoded from the order id by default; the
``fixed_offset`` rule reproduces the legacy reports, which cut the month from
characters 2 to 7 of the id and so lose every shop numbered 10 or more.

Every report is one partial-plus-final hash aggregation (a single shuffle of
pre-aggregated rows) followed by an ordered take or a sort of the small result.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.functions.money import line_revenue
from tillflow.functions.names import valid_k, valid_month
from tillflow.functions.order_ids import (
    decodable,
    decoded_shop,
    decoded_year_month,
    fixed_offset_month,
    fixed_offset_shop,
)
from tillflow.operators.topk import product_order, top_k

MONTH_RULES = ("decoded", "fixed_offset")


def in_month(sales: DataFrame, year_month, rule: str = "decoded") -> DataFrame:
    """Rows of one month. Under the decoded rule a stored year_month column is used
    when present, so a month-partitioned store reads one partition."""
    if rule == "decoded":
        m = valid_month(year_month)
        if "year_month" in sales.columns:
            return sales.filter(F.col("year_month") == F.lit(m))
        return sales.filter(decodable() & (decoded_year_month() == F.lit(m)))
    if rule == "fixed_offset":
        text = str(valid_month(year_month))
        return sales.filter(fixed_offset_month() == F.lit(text))
    raise ValueError(f"month rule must be one of {MONTH_RULES}, got {rule!r}")


def units_by_product(sales: DataFrame) -> DataFrame:
    """Units sold per exact (product_id, product_name), every group, no order."""
    return sales.groupBy("product_id", "product_name").agg(F.sum("amount").alias("total_amount"))


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best sellers by units: total descending, ties by product_id then name."""
    return top_k(units_by_product(sales), valid_k(k), product_order("total_amount"))


def top_products_in_month(sales: DataFrame, k: int = 5, year_month=202101, rule: str = "decoded") -> DataFrame:
    k = valid_k(k)
    return top_products(in_month(sales, year_month, rule), k)


def revenue_per_product(sales: DataFrame) -> DataFrame:
    """Revenue per exact (product_id, product_name), no order."""
    return sales.groupBy("product_id", "product_name").agg(F.sum(line_revenue()).alias("total_revenue"))


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Revenue of every product, highest first. There is no date filter."""
    return revenue_per_product(sales).orderBy(*product_order("total_revenue"))


def revenue_by_product_in_month(sales: DataFrame, year_month=202101) -> DataFrame:
    return revenue_by_product(in_month(sales, year_month, "decoded"))


def revenue_by_shop(sales: DataFrame, year_month=202101, rule: str = "decoded") -> DataFrame:
    """Revenue per shop within one month, by shop number (2 before 10).

    Shops without rows in the month are absent; a shop whose revenues are all
    null has a null total.
    """
    rows = in_month(sales, year_month, rule)
    shop = decoded_shop() if rule == "decoded" else fixed_offset_shop()
    return (
        rows.select(shop.alias("shop_id"), line_revenue().alias("revenue"))
        .groupBy("shop_id")
        .agg(F.sum("revenue").alias("shop_revenue"))
        .orderBy(F.col("shop_id").asc_nulls_last())
    )


# SQL twins. The view name and K are bound values, never pasted into the text.
TOP_PRODUCTS_STATEMENT = """
SELECT product_id, product_name, SUM(amount) AS total_amount
FROM IDENTIFIER(:view)
GROUP BY product_id, product_name
ORDER BY total_amount DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST
LIMIT :k
"""

REVENUE_BY_PRODUCT_STATEMENT = """
SELECT product_id, product_name,
       SUM(CAST(amount AS BIGINT) * CAST(price AS BIGINT) - CAST(discount AS BIGINT)) AS total_revenue
FROM IDENTIFIER(:view)
GROUP BY product_id, product_name
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST
"""


def register_sales(sales: DataFrame, view: str) -> str:
    """Expose the sales store to SQL under a caller-chosen name."""
    sales.createOrReplaceTempView(view)
    return view


def top_products_sql(spark: SparkSession, view: str, k: int = 5) -> DataFrame:
    return spark.sql(TOP_PRODUCTS_STATEMENT, args={"view": view, "k": valid_k(k)})


def revenue_by_product_sql(spark: SparkSession, view: str) -> DataFrame:
    return spark.sql(REVENUE_BY_PRODUCT_STATEMENT, args={"view": view})


# DuckDB statements over the same tables (views named after the tables) that
# state what each report returns; the tests compare the Spark results with them.
TOP_PRODUCTS_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM pos_lines GROUP BY product_id, product_name
ORDER BY total_amount DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
LIMIT 5
"""

UNITS_BY_PRODUCT_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM pos_lines GROUP BY product_id, product_name
"""

TOP_PRODUCTS_IN_MONTH_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM pos_lines
WHERE order_id >= 100000000000000 AND (order_id // 100000000) % 1000000 = 202101
GROUP BY product_id, product_name
ORDER BY total_amount DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
LIMIT 5
"""

TOP_PRODUCTS_IN_MONTH_FIXED_OFFSET_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM pos_lines
WHERE substr(CAST(order_id AS VARCHAR), 2, 6) = '202101'
GROUP BY product_id, product_name
ORDER BY total_amount DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
LIMIT 5
"""

REVENUE_BY_PRODUCT_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount * price - discount) AS BIGINT) AS total_revenue
FROM pos_lines GROUP BY product_id, product_name
ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
"""

REVENUE_BY_PRODUCT_IN_MONTH_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount * price - discount) AS BIGINT) AS total_revenue
FROM pos_lines
WHERE order_id >= 100000000000000 AND (order_id // 100000000) % 1000000 = 202101
GROUP BY product_id, product_name
ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
"""

REVENUE_BY_SHOP_DUCKDB = """
SELECT order_id // 100000000000000 AS shop_id,
       CAST(SUM(amount * price - discount) AS BIGINT) AS shop_revenue
FROM pos_lines
WHERE order_id >= 100000000000000 AND (order_id // 100000000) % 1000000 = 202101
GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_SHOP_FIXED_OFFSET_DUCKDB = """
SELECT CAST(CASE WHEN length(CAST(order_id AS VARCHAR)) = 16 THEN substr(CAST(order_id AS VARCHAR), 1, 2)
                 ELSE substr(CAST(order_id AS VARCHAR), 1, 1) END AS BIGINT) AS shop_id,
       CAST(SUM(amount * price - discount) AS BIGINT) AS shop_revenue
FROM pos_lines
WHERE substr(CAST(order_id AS VARCHAR), 2, 6) = '202101'
GROUP BY 1 ORDER BY 1
"""

RECONCILE_SHOP_MONTH_RULES_DUCKDB = f"""
WITH l AS ({REVENUE_BY_SHOP_DUCKDB}), r AS ({REVENUE_BY_SHOP_FIXED_OFFSET_DUCKDB})
SELECT 'left_only' AS side, * FROM (SELECT shop_id, shop_revenue FROM l EXCEPT ALL SELECT shop_id, shop_revenue FROM r)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT shop_id, shop_revenue FROM r EXCEPT ALL SELECT shop_id, shop_revenue FROM l)
"""

REVENUE_PER_PRODUCT_DUCKDB = """
SELECT product_id, product_name, CAST(SUM(amount * price - discount) AS BIGINT) AS total_revenue
FROM pos_lines GROUP BY product_id, product_name
"""

TOP_PRODUCTS_WITH_APPENDED_ROW_DUCKDB = f"""
SELECT * FROM ({TOP_PRODUCTS_DUCKDB})
UNION ALL SELECT 1, 'Test Product', 999
"""
