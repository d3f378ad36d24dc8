"""Calendar date ranges."""

from calendar import monthrange
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, to_date

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def month_of(cls, day: date) -> "Period":
        """Return the calendar month containing ``day``."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @property
    def num_days(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [self.start + offset * ONE_DAY for offset in range(self.num_days)]

    def with_trailing(self, num_days: int) -> "Period":
        """Return the period extended backwards to cover a trailing window of ``num_days`` days for each date."""
        return Period(self.start - (num_days - 1) * ONE_DAY, self.end)

    def split(self, num_days: int) -> Iterator["Period"]:
        """Split the period into consecutive periods of at most ``num_days`` days."""
        for chunk_start in self.days()[::num_days]:
            yield Period(
                chunk_start, min(chunk_start + (num_days - 1) * ONE_DAY, self.end)
            )

    def covers(self, time_col: Column | str) -> Column:
        """Check whether a date or timestamp falls in the period. Pushed down to Parquet scans as a range filter."""
        return to_date(time_col).between(self.start, self.end)

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per day."""
        offsets = spark.range(self.num_days, numPartitions=1)
        return offsets.select(
            date_add(lit(self.start), col("id").cast("int")).alias(column)
        )
