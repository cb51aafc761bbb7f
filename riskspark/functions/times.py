"""Wall-clock arithmetic on `timestamp_ntz`.

`date_trunc` and `timestamp_diff` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions are independent of the time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | str) -> Column:
    """Convert a date, naive datetime or ISO string to a `timestamp_ntz` literal."""
    return F.to_timestamp_ntz(F.lit(str(value)))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods rather than calendar days; negative if `end` precedes `start`."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def is_weekend(ts: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(ts) >= 5).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )
