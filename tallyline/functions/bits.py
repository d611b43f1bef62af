"""Bitmap encoding for sets of integers.

Nearby integers, such as a file's line numbers, share a bucket of 64 values. Aggregating their bit masks with
``bit_or`` gives an exact distinct set, partially aggregated to one row per bucket before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

BITMAP_WIDTH = 64


def bitmap_start(value: Column) -> Column:
    """Return the lower bound of the bitmap bucket containing ``value``. Negative values are supported."""
    return value.bitwiseAND(-BITMAP_WIDTH)


def bit_mask(value: Column) -> Column:
    """Return a mask with a single bit set at the position of ``value`` within its bucket."""
    bit_position = value.bitwiseAND(BITMAP_WIDTH - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
