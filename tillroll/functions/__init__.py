"""Column expressions and keys built from Spark's built-in functions."""

from tillroll.functions.columns import (
    clock_hour,
    is_clock_time,
    joined,
    month_start,
    receipt_month,
    shop_number,
    split_bucket,
    written_hour,
)
from tillroll.functions.ids import dense_index, with_ordered_id

__all__ = [
    "clock_hour", "dense_index", "is_clock_time", "joined", "month_start",
    "receipt_month", "shop_number", "split_bucket",
    "with_ordered_id", "written_hour",
]
