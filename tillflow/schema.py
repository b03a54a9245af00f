"""Column names, schemas and fixed values shared by every module."""

from pyspark.sql import types as T

# Header line of every shop-hour sales file, as the tills write it.
SALES_HEADER = "OrderID,ProductID,ProductName,Amount,Price,Discount"
SALES_FILE_COLUMNS = ["OrderID", "ProductID", "ProductName", "Amount", "Price", "Discount"]

# Our names for the six file columns, in file order.
LINE_COLUMNS = ["order_id", "product_id", "product_name", "amount", "price", "discount"]
NUMERIC_LINE_COLUMNS = ["order_id", "product_id", "amount", "price", "discount"]

# Columns of the stored sales table (pos_lines).
STORE_COLUMNS = LINE_COLUMNS + ["source_file", "loaded_at"]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("discount", T.LongType()),
    ]
)

STORE_SCHEMA = T.StructType(
    LINE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Headed sales file read by column name: the file's own names, renamed after reading.
SALES_FILE_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.StringType()),
        T.StructField("ProductID", T.StringType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Amount", T.StringType()),
        T.StructField("Price", T.StringType()),
        T.StructField("Discount", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Report schemas: the four published reports.
UNITS_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_amount", T.LongType()),
    ]
)
REVENUE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("total_revenue", T.LongType()),
    ]
)
SHOP_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("shop_revenue", T.LongType()),
    ]
)

# Layout of the packed order id: shop, then yyyyMMddHH, then a 4-digit sequence.
SHOP_FACTOR = 10**14
HOUR_FACTOR = 10**4
MONTH_FACTOR = 10**8

# Opening-hour slots and year the tills export for.
FIRST_SLOT_HOUR = 6
LAST_SLOT_HOUR = 23
SALES_YEAR = 2021
