"""Activity bitmaps: an entity's last month of daily activity, packed into the integer column ``bits``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    lit,
)

from factloom.functions.bits import (
    ALL_BITS,
    BITMAP_WIDTH,
    TOP_BIT,
    is_active_within,
    to_bit_string,
    pack_dates,
    single_bit,
)
from factloom.operators.activity import with_event_date
from factloom.periods import Period

WEEK_DAYS = 7
MONTH_DAYS = 31
FLAG_DAYS = {
    "daily_active": 1,
    "weekly_active": WEEK_DAYS,
    "monthly_active": MONTH_DAYS,
}


def _validate_days(days: int, width: int) -> None:
    if not 1 <= days <= width:
        raise ValueError(f"a bitmap holds 1 to {width} days, not {days}")


def build_activity_bitmap(
    snapshots: DataFrame, days: int = MONTH_DAYS, top_bit: int = TOP_BIT
) -> DataFrame:
    """Pack each snapshot's ``dates_active`` into ``bits``, without a shuffle.

    With ``top_bit=32`` the snapshot date itself falls just outside the 32 bits, so flags and counts
    cover completed days only.
    """
    _validate_days(days, top_bit + 1)
    return snapshots.withColumn(
        "bits", pack_dates("dates_active", "snapshot_date", days, top_bit)
    )


def build_daily_bitmaps(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: Period,
    days: int = MONTH_DAYS,
) -> DataFrame:
    """Compute ``bits`` per entity and ``snapshot_date`` in the period, omitting all-zero bitmaps.

    A 64-bit word holds the bitmaps of ``65 - days`` consecutive snapshots. Events are aggregated into
    these words before the only shuffle, and each snapshot is then extracted with a bit shift.
    """
    _validate_days(days, BITMAP_WIDTH)
    snapshots_per_word = 65 - days
    last_offset = period.num_days - 1
    first_word = f"int(greatest(_day, 0) div {snapshots_per_word})"
    last_word = f"int(least(_day + {days - 1}, {last_offset}) div {snapshots_per_word})"
    words = (
        with_event_date(
            events.filter(period.with_trailing(days).covers(time_col)), keys, time_col
        )
        .select(*keys, datediff("event_date", lit(period.start)).alias("_day"))
        .withColumn("_word", expr(f"explode(sequence({first_word}, {last_word}))"))
        .withColumn("_origin", col("_word") * snapshots_per_word)
        .groupBy(*keys, "_origin")
        .agg(expr(f"bit_or(shiftleft(1L, _day - _origin + {days - 1})) AS _days"))
    )
    shifts = expr(
        f"explode(sequence(0, least({snapshots_per_word - 1}, {last_offset} - _origin)))"
    )
    bits = expr(
        f"shiftleft(shiftrightunsigned(_days, _shift) & {2**days - 1}L, {BITMAP_WIDTH - days})"
    )
    snapshot_date = date_add(lit(period.start), expr("_origin + _shift"))
    return (
        words.withColumn("_shift", shifts)
        .select(*keys, snapshot_date.alias("snapshot_date"), bits.alias("bits"))
        .filter("bits != 0")
    )


def describe_bitmap(bitmaps: DataFrame) -> DataFrame:
    """Add each bitmap's integer value, 32-character binary string and active day count."""
    bits = col("bits")
    return bitmaps.withColumns(
        {
            "total_int_value": bits,
            "total_bit_value": to_bit_string(bits),
            "combined_bits_count": bit_count(bits.bitwiseAND(ALL_BITS)),
        }
    )


def with_activity_flags(bitmaps: DataFrame) -> DataFrame:
    """Add ``monthly_active``, ``weekly_active`` and ``daily_active``."""
    bits = col("bits")
    return bitmaps.withColumns(
        {
            flag: is_active_within(bits, days)
            for flag, days in reversed(FLAG_DAYS.items())
        }
    )


def explode_activity_calendar(
    bitmaps: DataFrame, keys: Sequence[str], days: int = MONTH_DAYS
) -> DataFrame:
    """Unpack bitmaps into one row per ``series_date``, with ``is_active`` and that day's ``bit_value``."""
    _validate_days(days, BITMAP_WIDTH)
    bit_value = col("bits").bitwiseAND(single_bit(TOP_BIT - col("age")))
    return bitmaps.withColumn("age", expr(f"explode(sequence(0, {days - 1}))")).select(
        *keys,
        date_sub("snapshot_date", "age").alias("series_date"),
        (bit_value != 0).alias("is_active"),
        bit_value.alias("bit_value"),
    )
