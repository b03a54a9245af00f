"""Entry points: one function per query, taking ``(spark, data_dir)``.

``data_dir`` holds the stored tables (``pos_lines``, ``landing_files``,
``shops``, ``products``) as Parquet. Parameters default to the values the
reports are normally run with (K = 5, month 202101) and can be overridden.
Jobs that store output write under a fresh folder of ``spark.checkpoint.dir``
unless an explicit path is given.

Run one from the command line with ``python -m tillflow <query> <data_dir>``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tillflow.config import fresh_dir
from tillflow.plans import assortment, calendar, clean, coverage, decoding, estimates, generate, quality, reports, segments, shops as shop_plans
from tillflow.plans import products as product_plans
from tillflow.plans import daily_mart, deliveries, export, files, loads, receipts, recovery, restatements, store
from tillflow.operators.reconcile import reconcile
from tillflow.operators.topk import product_order
from tillflow.schema import (
    REVENUE_REPORT_SCHEMA,
    SHOP_REPORT_SCHEMA,
    STORE_COLUMNS,
    STORE_SCHEMA,
    UNITS_REPORT_SCHEMA,
)
from tillflow.sinks.csv_reports import read_report, write_report
from tillflow.sinks.jdbc import append_once, read_jdbc, replace_table
from tillflow.streaming import sales_stream as live
from tillflow.sources import tables


def _stored(spark: SparkSession, df: DataFrame, name: str, schema, path: str | None, order=()) -> DataFrame:
    """Write a report as a headed CSV directory (replacing it) and read it back, in
    ``order``: files are read by size, not in the order they were written."""
    path = path or fresh_dir(spark, name)
    write_report(df, path)
    report = read_report(spark, path, schema)
    return report.orderBy(*order) if order else report


# --- the four reports -------------------------------------------------------


def top_products(spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """The K best-selling products by units over the whole store, stored as CSV."""
    report = reports.top_products(tables.pos_lines(spark, data_dir), k)
    return _stored(spark, report, "top_products", UNITS_REPORT_SCHEMA, out)


def top_products_in_month(
    spark: SparkSession, data_dir: str, k: int = 5, year_month=202101, out: str | None = None
) -> DataFrame:
    """The K best sellers within one month, the month decoded from order ids."""
    report = reports.top_products_in_month(tables.pos_lines(spark, data_dir), k, year_month, "decoded")
    return _stored(spark, report, "top_products_in_month", UNITS_REPORT_SCHEMA, out)


def top_products_in_month_fixed_offset(
    spark: SparkSession, data_dir: str, k: int = 5, year_month="202101", out: str | None = None
) -> DataFrame:
    """The monthly top-K with the month cut from fixed id positions, as the legacy report did."""
    report = reports.top_products_in_month(tables.pos_lines(spark, data_dir), k, year_month, "fixed_offset")
    return _stored(spark, report, "top_products_in_month_fixed_offset", UNITS_REPORT_SCHEMA, out)


def revenue_by_product(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Revenue of every product over the whole store, highest first, stored as CSV."""
    report = reports.revenue_by_product(tables.pos_lines(spark, data_dir))
    return _stored(spark, report, "revenue_by_product", REVENUE_REPORT_SCHEMA, out, product_order("total_revenue"))


def revenue_by_shop(spark: SparkSession, data_dir: str, year_month=202101, out: str | None = None) -> DataFrame:
    """Revenue of each shop in one month, shops in numeric order, stored as CSV."""
    report = reports.revenue_by_shop(tables.pos_lines(spark, data_dir), year_month, "decoded")
    return _stored(spark, report, "revenue_by_shop", SHOP_REPORT_SCHEMA, out, ["shop_id"])


def revenue_by_shop_fixed_offset(
    spark: SparkSession, data_dir: str, year_month="202101", out: str | None = None
) -> DataFrame:
    """Monthly revenue per shop with shop and month cut from fixed id positions."""
    report = reports.revenue_by_shop(tables.pos_lines(spark, data_dir), year_month, "fixed_offset")
    return _stored(spark, report, "revenue_by_shop_fixed_offset", SHOP_REPORT_SCHEMA, out, ["shop_id"])


def top_products_sql(spark: SparkSession, data_dir: str, k: int = 5, view: str = "sales_store") -> DataFrame:
    """Top products answered by one SQL statement over a named view of the store."""
    reports.register_sales(tables.pos_lines(spark, data_dir), view)
    return reports.top_products_sql(spark, view, k)


def revenue_by_product_sql(spark: SparkSession, data_dir: str, view: str = "sales_store") -> DataFrame:
    """Revenue per product answered by one SQL statement over a named view of the store."""
    reports.register_sales(tables.pos_lines(spark, data_dir), view)
    return reports.revenue_by_product_sql(spark, view)


def reconcile_reports(spark: SparkSession, data_dir: str, year_month=202101) -> DataFrame:
    """Rows on which the decoded and fixed-offset shop reports for one month disagree."""
    sales = tables.pos_lines(spark, data_dir)
    left = reports.revenue_by_shop(sales, year_month, "decoded")
    right = reports.revenue_by_shop(sales, year_month, "fixed_offset")
    return reconcile(left, right)


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product over the whole store, without a limit."""
    return reports.units_by_product(tables.pos_lines(spark, data_dir))


def revenue_by_product_in_month(spark: SparkSession, data_dir: str, year_month=202101) -> DataFrame:
    """Revenue of every product within one month, highest first."""
    return reports.revenue_by_product_in_month(tables.pos_lines(spark, data_dir), year_month)


# --- decoding ---------------------------------------------------------------


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with decoded shop, month, sale hour and line revenue."""
    return decoding.enrich_sales(tables.pos_lines(spark, data_dir))


def decode_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order id split into shop, month, sale hour and sequence."""
    return decoding.decode_order_ids(tables.pos_lines(spark, data_dir))


def encode_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids rebuilt from the (shop, sale hour, sequence) triples of the store."""
    return decoding.encode_order_ids(decoding.id_triples(tables.pos_lines(spark, data_dir)))


def filter_month(spark: SparkSession, data_dir: str, year_month=202101) -> DataFrame:
    """The sales lines of one month, decoded from the order id."""
    return decoding.filter_month(tables.pos_lines(spark, data_dir), year_month)


# --- over time --------------------------------------------------------------


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide lines, units and revenue per month."""
    return calendar.monthly_revenue(tables.pos_lines(spark, data_dir))


def revenue_by_shop_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every shop in every month."""
    return calendar.revenue_by_shop_every_month(tables.pos_lines(spark, data_dir))


def top_products_every_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The K best sellers of every month, ranked within the month."""
    return calendar.top_products_every_month(tables.pos_lines(spark, data_dir), k)


def shop_rank_in_month(spark: SparkSession, data_dir: str, year_month=202101) -> DataFrame:
    """Shops ranked by revenue within one month."""
    return calendar.shop_rank_in_month(tables.pos_lines(spark, data_dir), year_month)


def shop_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth of each shop."""
    return calendar.shop_revenue_growth(tables.pos_lines(spark, data_dir))


def cumulative_shop_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's monthly revenue with its running total."""
    return calendar.cumulative_shop_revenue(tables.pos_lines(spark, data_dir))


def daily_revenue_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue of each shop on each day."""
    return calendar.daily_revenue_by_shop(tables.pos_lines(spark, data_dir))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue by hour of the day."""
    return calendar.hourly_sales_profile(tables.pos_lines(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and units by weekday and hour of day."""
    return calendar.weekday_hour_heatmap(tables.pos_lines(spark, data_dir))


# --- shops ------------------------------------------------------------------


def top_products_by_shop(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The K best sellers of each shop."""
    return shop_plans.top_products_by_shop(tables.pos_lines(spark, data_dir), k)


def product_mix_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of each shop's revenue."""
    return shop_plans.product_mix_by_shop(tables.pos_lines(spark, data_dir))


def peak_hour_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day in which each shop sells the most units."""
    return shop_plans.peak_hour_by_shop(tables.pos_lines(spark, data_dir))


def busiest_shop_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The K shop-hours with the highest revenue."""
    return shop_plans.busiest_shop_hours(tables.pos_lines(spark, data_dir), k)


def discount_share_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each shop's gross sales given away as discounts."""
    return shop_plans.discount_share_by_shop(tables.pos_lines(spark, data_dir))


def average_line_value_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per sales line in each shop."""
    return shop_plans.average_line_value_by_shop(tables.pos_lines(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and shop count per city."""
    return shop_plans.revenue_by_city(tables.pos_lines(spark, data_dir), tables.shops(spark, data_dir))


def shop_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by shop and product with shop subtotals and a grand total."""
    return shop_plans.shop_product_rollup(tables.pos_lines(spark, data_dir))


def revenue_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product revenues and shop revenues must add up to the same total."""
    return shop_plans.revenue_totals_check(tables.pos_lines(spark, data_dir))


def shop_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Shops grouped into k segments by the category mix of their revenue."""
    return segments.shop_segments(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir), k)


# --- products ---------------------------------------------------------------


def discount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much each product is discounted."""
    return product_plans.discount_by_product(tables.pos_lines(spark, data_dir))


def units_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines carry each unit count."""
    return product_plans.units_distribution(tables.pos_lines(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per catalogue category."""
    return product_plans.revenue_by_category(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir))


def price_points_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit price each product was sold at, how often and when."""
    return product_plans.price_points_by_product(tables.pos_lines(spark, data_dir))


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each product's monthly units over 2021."""
    return product_plans.product_sales_trend(tables.pos_lines(spark, data_dir))


# --- data quality -----------------------------------------------------------


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines breaking each validation rule."""
    return quality.validate_lines(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write clean lines to a store table and bad lines with a reason to a quarantine
    table; return the quarantine as stored."""
    out = out or fresh_dir(spark, "quarantine_bad_lines")
    clean, bad = quality.split_quarantine(tables.pos_lines(spark, data_dir))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def clean_sales(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each usable sale once to a clean table and every unusable line, with its
    reason, to a quarantine table; return the clean table as stored."""
    out = out or fresh_dir(spark, "clean_sales")
    sales = tables.pos_lines(spark, data_dir)
    judged = clean.with_reason(sales, tables.products(spark, data_dir))
    clean.clean_sales(judged).write.parquet(f"{out}/clean")
    clean.rejected_lines(judged, sales.columns).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def receipt_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store one row per receipt with what was paid, where and when, and return the table."""
    out = out or fresh_dir(spark, "receipt_totals")
    judged = clean.with_reason(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir))
    lines = tables.read_table(spark, data_dir, "receipt_lines")
    receipts.receipt_totals(lines, clean.good_order_lines(judged)).write.parquet(out)
    return spark.read.parquet(out)


def daily_sales_mart(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the daily product sales of every shop, each hour taken from its last file, and the
    unusable lines of these files with their reason; return the daily table."""
    out = out or fresh_dir(spark, "daily_sales_mart")
    sales, versions = tables.pos_lines(spark, data_dir).select(*STORE_COLUMNS), tables.landing_files(spark, data_dir)
    catalogue = tables.products(spark, data_dir)
    last = daily_mart.last_files(sales, versions)
    landed = daily_mart.landed_lines(versions, last)
    judged = clean.with_reason(daily_mart.stored_lines(sales, last).unionByName(landed), catalogue)
    daily_mart.daily_product_sales(clean.clean_sales(judged)).write.parquet(f"{out}/daily")
    # Few lines are unusable, so only these are looked up among the last files here.
    stored, new = (clean.rejected_lines(clean.with_reason(lines, catalogue), STORE_COLUMNS) for lines in (sales, landed))
    daily_mart.stored_lines(stored, last).unionByName(new).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/daily")


def recover_rejected_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the clean table, add the rejected lines that the catalogue completes, and return
    these. The others stay as they were in the quarantine, with what still rejects them."""
    out = out or fresh_dir(spark, "recover_rejected_lines")
    sales, catalogue = tables.pos_lines(spark, data_dir), tables.products(spark, data_dir)
    judged = clean.with_reason(sales, catalogue)
    clean.clean_sales(judged).write.parquet(f"{out}/clean")
    rejected = clean.rejected_lines(judged, sales.columns).checkpoint()
    fillable = F.col("reason").isin(*recovery.FILLABLE)
    again = clean.with_reason(recovery.filled_lines(rejected.where(fillable), catalogue), catalogue)
    clean.priced(clean.good_lines(again).subtract(clean.usable_lines(judged))).write.parquet(f"{out}/recovered")
    left = again.where("reason is not null").select("stored.*", "reason")
    rejected.where(~fillable).unionByName(left).write.parquet(f"{out}/quarantine")
    recovered = spark.read.parquet(f"{out}/recovered")
    recovered.write.mode("append").parquet(f"{out}/clean")
    return recovered


def refund_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that brought in nothing or less, per shop and product."""
    return assortment.refund_lines(tables.pos_lines(spark, data_dir))


def product_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest time each shop went without selling a product it sells."""
    return assortment.product_outages(tables.pos_lines(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together, with the lift of every pair."""
    return assortment.product_pairs(tables.read_table(spark, data_dir, "receipt_lines"), tables.pos_lines(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hour's deliveries changed the revenue of the months they touched."""
    return restatements.revenue_restatements(tables.pos_lines(spark, data_dir), tables.landing_files(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that occur more than once, identical in every column."""
    return quality.duplicate_lines(tables.pos_lines(spark, data_dir))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct line."""
    return quality.dedupe_lines(tables.pos_lines(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files loaded more than once under different names, by identical content."""
    return quality.duplicate_files(tables.pos_lines(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of product names that differ from the catalogue."""
    return quality.product_name_variants(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir))


def price_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose price differs from the list price."""
    return quality.price_mismatch_lines(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir))


def retired_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales dated outside their product's catalogue dates."""
    return quality.retired_product_sales(tables.pos_lines(spark, data_dir), tables.products(spark, data_dir))


def file_hour_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop and hour read back from each source file name."""
    return quality.file_hour_from_name(tables.pos_lines(spark, data_dir))


def order_file_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order id names another shop or hour than their file."""
    return quality.order_file_mismatch(tables.pos_lines(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files loaded more than a day after their hour ended."""
    return quality.late_files(tables.pos_lines(spark, data_dir))


def late_delivery_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines per shop and month that were loaded more than a day late."""
    return quality.late_delivery_by_shop(tables.pos_lines(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose sequence numbers have holes."""
    return quality.sequence_gaps(tables.pos_lines(spark, data_dir))


def late_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue that reached each month after it had closed."""
    return quality.late_line_impact(tables.pos_lines(spark, data_dir))


# --- coverage and generation ------------------------------------------------


def shop_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop x day x opening-hour grid of expected sales files."""
    return coverage.shop_hour_grid(tables.shops(spark, data_dir))


def missing_shop_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening hours of 2021 without a sales file in the store."""
    return coverage.missing_shop_hours(tables.shops(spark, data_dir), tables.pos_lines(spark, data_dir))


def shop_opening_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each shop's opening hours with a sales file."""
    return coverage.shop_opening_coverage(tables.shops(spark, data_dir), tables.pos_lines(spark, data_dir))


def shop_day_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2021 on which an open shop delivered no sales file at all."""
    return coverage.shop_day_closures(tables.shops(spark, data_dir), tables.pos_lines(spark, data_dir))


def generate_sales(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible synthetic sales table over the shops and catalogue."""
    return generate.generate_sales(tables.shops(spark, data_dir), tables.products(spark, data_dir), seed)


# --- estimates and models ---------------------------------------------------


def approx_distinct_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct order ids per month."""
    return estimates.approx_distinct_orders_by_month(tables.pos_lines(spark, data_dir))


def approx_median_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median line revenue per shop."""
    return estimates.approx_median_line_revenue(tables.pos_lines(spark, data_dir))


def approx_product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products making up a large share of all lines, with line counts."""
    return estimates.approx_product_frequency(tables.pos_lines(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Monthly revenue estimated from a seeded 10% sample."""
    return estimates.sampled_revenue_estimate(tables.pos_lines(spark, data_dir), 0.1, seed)


def anomalous_shop_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-hours whose revenue lies far from the shop's usual revenue at that hour."""
    return estimates.anomalous_shop_hours(tables.pos_lines(spark, data_dir))


def missing_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue of every opening hour whose sales file is missing."""
    return estimates.missing_hour_revenue(tables.shops(spark, data_dir), tables.pos_lines(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units forecast per shop and opening hour for the next two weeks."""
    return estimates.hourly_demand_forecast(tables.pos_lines(spark, data_dir), tables.shops(spark, data_dir))


# --- files, store and deliveries --------------------------------------------


def csv_report_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store revenue per product as a headed CSV directory and read it back with its schema."""
    report = reports.revenue_per_product(tables.pos_lines(spark, data_dir))
    return _stored(spark, report, "csv_report_roundtrip", REVENUE_REPORT_SCHEMA, out)


def shop_hour_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the store as one headed CSV per shop-hour and count each file's lines back."""
    out = out or fresh_dir(spark, "shop_hour_files")
    files.write_shop_hour_files(tables.pos_lines(spark, data_dir), out)
    return files.slot_line_counts(spark, out)


def compact_store_by_month(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the sales lines as a month-partitioned columnar table and read it back."""
    out = out or fresh_dir(spark, "compact_store_by_month")
    store.write_store(tables.pos_lines(spark, data_dir), out)
    return store.read_store(spark, out)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file version waiting in the landing directory, described before ingest."""
    return deliveries.delivery_report(tables.landing_files(spark, data_dir), tables.pos_lines(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines against the latest delivered version, for every redelivered file."""
    return deliveries.redelivery_diff(tables.landing_files(spark, data_dir), tables.pos_lines(spark, data_dir))


def replace_redelivered(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the delivered files into the store by name (twice, to show it is idempotent)."""
    out = out or fresh_dir(spark, "replace_redelivered")
    merged = deliveries.replace_redelivered(
        spark, tables.pos_lines(spark, data_dir), tables.landing_files(spark, data_dir), out
    )
    return merged.select("order_id", "product_id", "product_name", "amount", "price", "discount", "source_file")


def incremental_month_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The shop-by-month revenue table after a merge, recomputed only for touched months."""
    out = out or fresh_dir(spark, "incremental_month_refresh")
    return deliveries.incremental_month_refresh(
        spark, tables.pos_lines(spark, data_dir), tables.landing_files(spark, data_dir), out
    )


# --- databases ----------------------------------------------------------------


def in_process_database(name: str) -> tuple[str, dict]:
    """Connection settings of an in-memory Derby database living in this JVM only."""
    url = f"jdbc:derby:memory:{name}_{uuid.uuid4().hex};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def jdbc_overwrite(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Replace table revenue_product with revenue per product, twice; read the table back."""
    if url is None:
        url, properties = in_process_database("jdbc_overwrite")
    report = reports.revenue_per_product(tables.pos_lines(spark, data_dir))
    for _ in range(2):
        replace_table(report, url, "revenue_product", properties)
    return read_jdbc(spark, url, "revenue_product", properties)


def jdbc_append(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Replace table top_products_all_time with the top five, then append a literal row;
    repeating the append adds nothing."""
    if url is None:
        url, properties = in_process_database("jdbc_append")
    report = reports.top_products(tables.pos_lines(spark, data_dir), 5)
    replace_table(report, url, "top_products_all_time", properties)
    literal = spark.createDataFrame([(1, "Test Product", 999)], UNITS_REPORT_SCHEMA)
    for _ in range(2):
        append_once(literal, url, "top_products_all_time", properties, key="test product")
    return read_jdbc(spark, url, "top_products_all_time", properties)


def store_four_reports(spark: SparkSession, sales: DataFrame, root: str) -> list[tuple[str, str, object]]:
    """Build and store the four published reports; return (path, table, schema) entries."""
    built = {
        "top_products": reports.top_products(sales, 5),
        "top_products_in_month": reports.top_products_in_month(sales, 5, 202101),
        "revenue_by_product": reports.revenue_by_product(sales),
        "revenue_by_shop": reports.revenue_by_shop(sales, 202101),
    }
    return [(write_report(built[name], f"{root}/{name}"), *entry) for name, entry in export.REPORTS.items()]


def export_reports(
    spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None, out: str | None = None
) -> DataFrame:
    """Store the four reports as CSV and publish each into its database table."""
    if url is None:
        url, properties = in_process_database("export_reports")
    root = out or fresh_dir(spark, "export_reports")
    entries = store_four_reports(spark, tables.pos_lines(spark, data_dir), root)
    return export.export_reports(spark, entries, url, properties).drop("total")


# --- streams over the sales lines -------------------------------------------


def stream_hourly_revenue(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Revenue per shop and sale hour, kept up to date as the sales lines stream in."""
    out = out or fresh_dir(spark, "stream_hourly_revenue")
    stream = live.sales_stream(spark, data_dir, glob="pos_lines.parquet")
    live.hourly_revenue_stream(spark, stream, f"{out}/table", f"{out}/checkpoint")
    table = loads.stored_rows(
        spark, f"{out}/table", StructType.fromDDL("shop_id bigint, sale_hour timestamp_ntz, lines bigint, revenue bigint")
    )
    return table.select("shop_id", "sale_hour", "lines", "revenue")


def stream_shop_month_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Shop-by-month totals merged into a stored summary batch by batch."""
    out = out or fresh_dir(spark, "stream_shop_month_upsert")
    stream = live.sales_stream(spark, data_dir, glob="pos_lines.parquet")
    live.shop_month_upsert_stream(spark, stream, f"{out}/table", f"{out}/checkpoint")
    table = loads.stored_rows(spark, f"{out}/table", StructType.fromDDL("shop_id bigint, year_month int, lines bigint, revenue bigint"))
    return table.select("shop_id", "year_month", "lines", F.col("revenue").alias("shop_revenue"))


def stream_top_products(spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """The K best sellers, republished after every batch of the sales stream."""
    out = out or fresh_dir(spark, "stream_top_products")
    stream = live.sales_stream(spark, data_dir, glob="pos_lines.parquet")
    live.top_products_stream(stream, f"{out}/table", f"{out}/checkpoint", k)
    table = loads.stored_rows(spark, f"{out}/table", StructType.fromDDL("product_id bigint, product_name string, total_amount bigint"))
    return table.select("product_id", "product_name", "total_amount")


def stream_dedupe_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each distinct sales line once, across all batches of the stream."""
    out = out or fresh_dir(spark, "stream_dedupe_lines")
    stream = live.sales_stream(spark, data_dir, glob="pos_lines.parquet")
    live.dedupe_stream(spark, stream, f"{out}/table", f"{out}/checkpoint")
    table = loads.stored_rows(spark, f"{out}/table", STORE_SCHEMA)
    return table.select(*STORE_COLUMNS)
