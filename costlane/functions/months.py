"""Calendar month and time difference helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lit,
    month,
    sequence,
    substring_index,
    to_date,
    transform,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months, from the month of ``start`` to the month of ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @property
    def months(self) -> list[str]:
        """The months as ``YYYY-MM``, in order."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [
            f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
            for month_index in range(first, last + 1)
        ]


def month_label_sql(timestamp: str) -> str:
    return f"substring_index(string(date({timestamp})), '-', 2)"


def month_label(timestamp: str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``YYYY-MM``. Accepts a column name or SQL expression."""
    return expr(month_label_sql(timestamp))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def month_bounds(timestamp: Column | str) -> tuple[Column, Column]:
    """Return the month's inclusive start and exclusive end as ``timestamp_ntz``."""
    first_day = month_start(timestamp)
    return first_day.cast("timestamp_ntz"), add_months(first_day, 1).cast(
        "timestamp_ntz"
    )


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_series(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from the month of ``start`` to the month of ``end``, inclusive."""
    offsets = sequence(lit(0), month_number(end) - month_number(start), lit(1))
    return transform(offsets, lambda offset: add_months(month_start(start), offset))


def format_timestamp(timestamp: str) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD hh:mm:ss``, for clients that cannot represent year 1."""
    return substring_index(col(timestamp).cast("string"), ".", 1)


def utc_day_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timezone-aware timestamp."""
    return expr(utc_day_sql(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference between two ``timestamp_ntz`` values, in seconds."""
    return (end - start).cast("decimal(20,6)")


def filter_by_months(df: DataFrame, months: Collection[str] | None) -> DataFrame:
    """Filter rows to the given months (all if None), adding a ``month`` column if it is missing.

    Tables partitioned by month already have that column, so the filter prunes partitions. For other
    tables, a range predicate on ``date`` is pushed down to the Parquet scan.
    """
    if "month" not in df.columns:
        df = df.withColumn("month", month_label("date"))
        if months:
            start, _ = month_bounds(lit(min(months)))
            _, end = month_bounds(lit(max(months)))
            df = df.filter((col("date") >= start) & (col("date") < end))
    return df if months is None else df.filter(col("month").isin(*months))
