"""Column expressions used by every query. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tillflow.functions.order_ids import (
    decodable,
    decoded_shop,
    decoded_year_month,
    decoded_hour_digits,
    decoded_sale_hour,
    hour_from_digits,
    decoded_seq,
    encode_order_id,
    fixed_offset_month,
    fixed_offset_shop,
)
from tillflow.functions.money import line_revenue
from tillflow.functions.names import slot_name, slot_file_name, file_shop, file_hour, valid_month
from tillflow.functions.lines import integer_field, line_field_values, parse_line_fields

__all__ = [
    "decodable",
    "decoded_shop",
    "decoded_year_month",
    "decoded_hour_digits",
    "decoded_sale_hour",
    "hour_from_digits",
    "decoded_seq",
    "encode_order_id",
    "fixed_offset_month",
    "fixed_offset_shop",
    "line_revenue",
    "slot_name",
    "slot_file_name",
    "file_shop",
    "file_hour",
    "valid_month",
    "integer_field",
    "parse_line_fields",
    "line_field_values",
]
