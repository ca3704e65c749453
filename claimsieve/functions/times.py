"""Time arithmetic in UTC that does not depend on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the microseconds elapsed from `start_ts` to `end_ts`."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def time_bucket(ts: Column | str, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the `duration`-sized bucket containing `ts`."""
    epoch_micros = F.unix_micros(ts)
    bucket_micros = F.lit(micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def time_bucket_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the `duration`-sized bucket containing `ts`."""
    return F.timestamp_micros(time_bucket(ts, duration) * micros(duration))


def add_interval(ts: Column | str, duration: timedelta) -> Column:
    """Add `duration` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(duration))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(ts), "month")


def format_month(month_col: str) -> Column:
    """Format a date column as year and month, such as 2024-03."""
    return F.substring_index(F.col(month_col).cast("string"), "-", 2)


def utc_day_start(day: date) -> Column:
    """Return the timestamp at which `day` starts in UTC."""
    return F.timestamp_micros(F.lit(micros(day - date(1970, 1, 1))))


def is_on_days(ts: str, days: tuple[date | None, ...] | None) -> Column:
    """Check whether `ts` falls on one of the UTC `days`. A None entry matches null timestamps.

    If `days` is None, every row matches. The extra range condition enables predicate pushdown.
    """
    if days is None:
        return F.lit(True)
    timestamp = F.col(ts)
    predicate = timestamp.isNull() if None in days else F.lit(False)
    if non_null_days := [day for day in days if day is not None]:
        in_range = (timestamp >= utc_day_start(min(non_null_days))) & (
            timestamp < utc_day_start(max(non_null_days) + DAY)
        )
        predicate |= in_range & utc_day(ts).isin(non_null_days)
    return predicate
