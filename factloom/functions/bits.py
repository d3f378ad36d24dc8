"""Activity bitmaps: 32 bits stored in a bigint, where the leftmost bit represents the snapshot date."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    datediff,
    dayofmonth,
    expr,
    lpad,
    when,
)

BITMAP_WIDTH = 32
TOP_BIT = BITMAP_WIDTH - 1
ALL_BITS = 2**BITMAP_WIDTH - 1


def single_bit(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", expr("1L"), position)


def count_distinct_days_in_month(timestamp: Column | str) -> Column:
    """Return an aggregate that counts distinct days within one month, avoiding the shuffle of a distinct count."""
    return bit_count(bit_or(single_bit(dayofmonth(timestamp))))


def pack_dates(
    dates: Column | str, as_of: Column | str, days: int, top_bit: int = TOP_BIT
) -> Column:
    """Set bit ``top_bit - age`` for each date 0 to ``days - 1`` days before ``as_of``. Return 0 for a null array."""

    def set_date_bit(acc: Column, day: Column) -> Column:
        age = datediff(as_of, day)
        return when(
            age.between(0, days - 1), acc.bitwiseOR(single_bit(top_bit - age))
        ).otherwise(acc)

    empty_bitmap = expr("0L")
    return coalesce(aggregate(dates, empty_bitmap, set_date_bit), empty_bitmap)


def mask_bits_by_age(bitmap: Column, min_age: int, max_age: int) -> Column:
    """Keep only the bits whose age in days is between ``min_age`` and ``max_age``, inclusive."""
    if not 0 <= min_age <= max_age <= TOP_BIT:
        raise ValueError(
            f"a bitmap holds ages 0 to {TOP_BIT}, not {min_age} to {max_age}"
        )
    return bitmap.bitwiseAND((ALL_BITS >> min_age) ^ (ALL_BITS >> (max_age + 1)))


def is_active_within(bitmap: Column, days: int) -> Column:
    """Return whether a bit is set for any of the last ``days`` days."""
    return mask_bits_by_age(bitmap, 0, days - 1) != 0


def to_bit_string(bitmap: Column) -> Column:
    """Format the low 32 bits as a zero-padded binary string."""
    return lpad(F.bin(bitmap.bitwiseAND(ALL_BITS)), BITMAP_WIDTH, "0")
