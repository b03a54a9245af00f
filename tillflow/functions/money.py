"""Line revenue: units times unit price, minus the discount once per line.

The discount is an amount, not a percentage, and nothing is clamped at zero.
All operands are 64-bit integers, so large lines (1000 units at 89,000) cannot
overflow; any null operand gives a null revenue.
"""

from pyspark.sql import Column, DataFrame, functions as F


def line_revenue(amount="amount", price="price", discount="discount") -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    return a.cast("long") * p.cast("long") - d.cast("long")
