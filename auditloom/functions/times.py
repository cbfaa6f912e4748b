"""UTC date, hour and date range helpers, all independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR
MICROS = 1_000_000

_DAY_PATTERN = r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:[Zz]|[+-]{_HOUR_MINUTE})\z"


def parse_day(day: str | date) -> date:
    """Convert a date object or a yyyy-MM-dd or yyyy/MM/dd string to a date."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not re.fullmatch(_DAY_PATTERN, day):
        raise ValueError(f"Not a day written yyyy-MM-dd or yyyy/MM/dd: {day!r}")
    return date.fromisoformat(day.replace("/", "-"))


def midnight(day: str | date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(parse_day(day), time(), timezone.utc)


def parse_day_column(text: Column) -> Column:
    """Parse a yyyy-MM-dd or yyyy/MM/dd string as a date. Return null if invalid."""
    return when(
        text.rlike(rf"\A{_DAY_PATTERN}\z"), translate(text, "/", "-").try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 string as a timestamp with microsecond precision. Return null if invalid."""
    return when(text.rlike(_RFC_3339), upper(text).try_cast("timestamp"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def slot(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `instant`, counted from the epoch."""
    return floor_divide(unix_seconds(instant), bucket_seconds)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(slot(instant, DAY).cast("int"))


def hour_start(instant: Column | str) -> Column:
    return timestamp_seconds(slot(instant, HOUR) * HOUR)


def hour_of_day(instant: Column | str) -> Column:
    return pmod(slot(instant, HOUR), lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_divide(unix_micros(end) - unix_micros(start), MICROS)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days from `start` to `end`.

    If `end` is None, the range is open-ended when filtering events, but covers
    only the start day when listing or checking day folders.
    """

    start: date
    end: date | None = None

    @classmethod
    def of(cls, start: str | date, end: str | date | None = None) -> DayRange:
        return cls(parse_day(start), parse_day(end) if end else None)

    @property
    def last_folder_day(self) -> date:
        return self.end or self.start

    @property
    def label(self) -> str:
        """The start day as yyyyMMdd, for naming reports."""
        return self.start.strftime("%Y%m%d")

    def preceding(self) -> DayRange:
        """Return the range of equal length that ends the day before this one starts."""
        if self.end is None:
            raise ValueError("An open range has no length; give an end date")
        previous_end = self.start - timedelta(days=1)
        return DayRange(previous_end - (self.end - self.start), previous_end)

    def has_instant(self, instant: Column) -> Column:
        start_filter = instant >= midnight(self.start)
        return (
            start_filter & (instant < midnight(self.end) + timedelta(days=1))
            if self.end
            else start_filter
        )

    def has_date(self, day: Column) -> Column:
        return day.between(self.start, self.end) if self.end else day >= self.start

    def has_folder_day(self, day: Column) -> Column:
        return day.between(self.start, self.last_folder_day)

    def restrict(self, events: DataFrame) -> DataFrame:
        """Filter events to this range, with partition pruning on `event_date` if that column exists."""
        if "event_date" in events.columns:
            events = events.filter(self.has_date(col("event_date")))
        return events.filter(self.has_instant(col("event_time")))

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one `log_day` row per folder day. It is empty if the range is reversed."""
        day_count = max((self.last_folder_day - self.start).days + 1, 0)
        offsets_df = spark.range(day_count, numPartitions=1)
        return offsets_df.select(
            date_add(lit(self.start), col("id").cast("int")).alias("log_day")
        )
