"""Shop-hour file names and month arguments.

A sales file is named ``Shop-<shop>-<yyyyMMdd>-<HH>.csv``: shop unpadded, hour
two digits. Copies carry extra text (``Shop-7-20210105-06 (1).csv``); the first
match of the pattern anywhere in the name identifies the shop-hour.
"""

import re

from pyspark.sql import Column, functions as F

SLOT_PATTERN = r"Shop-([0-9]+)-([0-9]{8})-([0-9]{2})"
_MONTH_RE = re.compile(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_name(shop_id="shop_id", slot_start="slot_start") -> Column:
    """'Shop-<shop>-<yyyyMMdd>-<HH>' for a shop and the start of its hour."""
    return F.concat(
        F.lit("Shop-"),
        _col(shop_id).cast("string"),
        F.lit("-"),
        F.date_format(_col(slot_start), "yyyyMMdd-HH"),
    )


def slot_file_name(shop_id="shop_id", slot_start="slot_start") -> Column:
    return F.concat(slot_name(shop_id, slot_start), F.lit(".csv"))


def file_shop(name="source_file") -> Column:
    """Shop number of the first shop-hour pattern in a file name, null without a match."""
    digits = F.regexp_extract(_col(name), SLOT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def file_hour(name="source_file") -> Column:
    """Hour named by the first shop-hour pattern in a file name; null when there is no
    match, the digits are no real date or the hour exceeds 23."""
    return slot_hour(file_slot(name))


def file_slot(name="source_file") -> Column:
    """The first shop-hour pattern in a file name, empty without a match."""
    return F.regexp_extract(_col(name), SLOT_PATTERN, 0)


def slot_hour(slot: Column) -> Column:
    """The hour at the end of what :func:`file_slot` gives."""
    digits = [F.substring(slot, start, length).cast("int") for start, length in ((-11, 4), (-7, 2), (-5, 2), (-2, 2))]
    return F.when(slot != "", F.try_make_timestamp_ntz(*digits, F.lit(0), F.lit(0)))


def valid_month(year_month) -> int:
    """Check a month argument of the form YYYYMM (MM 01 to 12) and return it as an int.

    Raises ValueError otherwise, so a typo never replaces a report with an empty one.
    """
    text = str(year_month)
    if isinstance(year_month, bool) or not _MONTH_RE.match(text):
        raise ValueError(f"month must be YYYYMM with MM 01 to 12, got {year_month!r}")
    return int(text)


def valid_k(k) -> int:
    """Check a top-K argument: a non-negative integer."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"K must be an integer, got {k!r}")
    if k < 0:
        raise ValueError(f"K must not be negative, got {k}")
    return k
