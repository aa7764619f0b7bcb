"""Times and calendar fields. Everything here is in UTC, whatever the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, lit, month, replace, when, year

SECONDS_PER_DAY = 86_400

# A timestamp is 64 bits of microseconds.
_MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 10**6


def epoch_ms_to_timestamp(milliseconds: str) -> Column:
    """Cut epoch milliseconds toward zero to a timestamp in whole seconds; null if none can hold it."""
    seconds = f"({milliseconds} div 1000)"
    return expr(
        f"timestamp_seconds(if(abs({seconds}) <= {_MAX_TIMESTAMP_SECONDS}, {seconds}, NULL))"
    )


def plausible_timestamp(milliseconds: str) -> Column:
    """:func:`epoch_ms_to_timestamp`, but null outside the years 1600 to 9999."""
    first = start_of_day_ms_sql("DATE'1600-01-01'")
    last = start_of_day_ms_sql("DATE'9999-12-31' + 1")
    return when(
        expr(f"{milliseconds} >= {first} AND {milliseconds} < {last}"),
        epoch_ms_to_timestamp(milliseconds),
    )


def start_of_day(day: date | str) -> Column:
    """The instant at which a day begins."""
    return expr(f"TIMESTAMP_LTZ'{day} 00:00:00Z'")


def start_of_day_ms_sql(day: str) -> str:
    """SQL for the epoch milliseconds at which the day in an SQL date expression begins."""
    return f"(unix_date({day}) * {SECONDS_PER_DAY * 1000}L)"


def utc_date(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
    )


def date_key(timestamp: str) -> Column:
    """The date as ``YYYYMMDD`` text."""
    return replace(utc_date(timestamp).cast("string"), lit("-"))


def calendar_parts(timestamp: str) -> dict[str, Column]:
    """The columns ``year``, ``month``, ``day`` and ``hour``."""
    day = utc_date(timestamp)
    hour = expr(f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div 3600)")
    return {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "hour": hour,
    }
