"""Typed fields from the text of one sales-file line.

Fields are split at commas in file order (no quoting). A missing or empty field
is null, fields past the sixth are ignored, and a numeric field that is not an
integer (surrounding spaces allowed) is null. Names are kept exactly, spaces
and Unicode form included.
"""

from pyspark.sql import Column, functions as F

from tillflow.schema import LINE_COLUMNS, NUMERIC_LINE_COLUMNS

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def integer_field(text: Column) -> Column:
    """A 64-bit integer from field text; null for empty, non-integer or out-of-range text."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("long"))


def line_field_values(line: Column) -> list[Column]:
    """The six typed values of a sales line, in file order, unnamed."""
    parts = F.split(line, ",", -1)
    out = []
    for i, name in enumerate(LINE_COLUMNS):
        raw = F.try_element_at(parts, F.lit(i + 1))
        if name in NUMERIC_LINE_COLUMNS:
            out.append(integer_field(raw))
        else:
            out.append(F.when(raw != "", raw))
    return out


def parse_line_fields(line: Column) -> list[Column]:
    """The six typed columns of a sales line, named as in the store."""
    return [v.alias(n) for v, n in zip(line_field_values(line), LINE_COLUMNS)]
