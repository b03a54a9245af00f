"""Decode and build packed order ids.

An order id is ``shop * 10^14 + yyyyMMddHH * 10^4 + seq``: the shop number
(unpadded, any number of digits), the sale hour and a 4-digit sequence that
restarts in every shop-hour file. The last 14 digits have a fixed width, so
the id is decoded from the right with integer ``div`` and ``%``; going through
floating point would be wrong above 2^53. Ids below 10^14 (garbled, fewer
than 15 digits) decode to null.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.schema import HOUR_FACTOR, MONTH_FACTOR, SHOP_FACTOR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(value: Column, divisor: int) -> Column:
    """Integer division (Spark's ``div``) without passing through floating point."""
    return F.call_function("div", value.cast("long"), F.lit(divisor).cast("long"))


def _decodable(order_id) -> Column:
    return _col(order_id) >= F.lit(SHOP_FACTOR)


def decodable(order_id="order_id") -> Column:
    """True for ids of 15 digits or more. Filtering on this plain comparison lets
    Parquet skip row groups; the decoded columns are null exactly when it is false."""
    return _col(order_id) >= F.lit(SHOP_FACTOR)


def decoded_shop(order_id="order_id") -> Column:
    """Shop number: everything left of the last 14 digits."""
    oid = _col(order_id)
    return F.when(_decodable(oid), int_div(oid, SHOP_FACTOR))


def decoded_year_month(order_id="order_id") -> Column:
    """yyyyMM as an int, kept as decoded even when the month is impossible (202113)."""
    oid = _col(order_id)
    return F.when(_decodable(oid), F.pmod(int_div(oid, MONTH_FACTOR), F.lit(10**6)).cast("int"))


def decoded_hour_digits(order_id="order_id") -> Column:
    """The yyyyMMddHH digits as a long, null for undecodable ids."""
    oid = _col(order_id)
    return F.when(_decodable(oid), F.pmod(int_div(oid, HOUR_FACTOR), F.lit(10**10)))


def decoded_sale_hour(order_id="order_id") -> Column:
    """Sale hour as timestamp_ntz when the digits form a real date and an hour 00-23."""
    return hour_from_digits(decoded_hour_digits(order_id))


def hour_from_digits(digits) -> Column:
    """Timestamp of yyyyMMddHH digits, null unless they form a real date and an hour 00-23.

    Building a timestamp costs far more than integer arithmetic, so queries that
    group by sale hour group by the digits first and convert once per group.
    """
    d = _col(digits)
    return F.try_make_timestamp_ntz(
        int_div(d, 1000000).cast("int"),
        F.pmod(int_div(d, 10000), F.lit(100)).cast("int"),
        F.pmod(int_div(d, 100), F.lit(100)).cast("int"),
        F.pmod(d, F.lit(100)).cast("int"),
        F.lit(0),
        F.lit(0),
    )


def decoded_seq(order_id="order_id") -> Column:
    """In-file sequence number (last four digits)."""
    oid = _col(order_id)
    return F.when(_decodable(oid), F.pmod(oid, F.lit(HOUR_FACTOR)).cast("int"))


def encode_order_id(shop_id="shop_id", sale_hour="sale_hour", seq="seq") -> Column:
    """Inverse of decoding: pack shop, sale hour and sequence into one 64-bit id."""
    h = _col(sale_hour)
    digits = (
        F.year(h).cast("long") * 1000000
        + F.month(h).cast("long") * 10000
        + F.dayofmonth(h).cast("long") * 100
        + F.hour(h).cast("long")
    )
    return _col(shop_id).cast("long") * F.lit(SHOP_FACTOR) + digits * F.lit(HOUR_FACTOR) + _col(seq).cast("long")


def fixed_offset_month(order_id="order_id") -> Column:
    """Month as the legacy reports cut it: characters 2 to 7 of the id's text.

    Right only for one-digit shops; kept to reproduce the legacy reports.
    """
    return F.substring(_col(order_id).cast("string"), 2, 6)


def fixed_offset_shop(order_id="order_id") -> Column:
    """Shop as the legacy reports cut it: two leading characters for a 16-character
    id, otherwise one."""
    s = _col(order_id).cast("string")
    return F.when(F.length(s) == 16, F.substring(s, 1, 2)).otherwise(F.substring(s, 1, 1)).try_cast("long")
