"""Time normalisation. Epoch values are milliseconds; dates and hours are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME = "yyyy-MM-dd HH:mm:ss"
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_epoch_ms(text: Column | str, fmt: str = TEXT_TIME) -> Column:
    """Text time (UTC) to epoch ms: NULL or empty text gives 0, unparsable text NULL."""
    t = _col(text)
    parsed = F.unix_millis(F.try_to_timestamp(t, F.lit(fmt)))
    return F.when(t.isNull() | (t == ""), F.lit(0).cast("long")).otherwise(parsed)


def parse_text_time(text: Column | str, fmt: str = TEXT_TIME, width: int = 19) -> Column:
    """Timestamp from the first ``width`` characters of a text time; NULL if invalid."""
    return F.try_to_timestamp(F.substring(_col(text), 1, width), F.lit(fmt))


def ms_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def utc_day_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms value, independent of the session zone."""
    days = (floor_ms(ms, DAY_MS) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(ts: Column | str) -> Column:
    return utc_day_of_ms(epoch_ms(ts))


def floor_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the UTC-aligned interval of ``size_ms`` holding ``ms`` (exact integer
    arithmetic; ``pmod`` keeps times before 1970 in the right interval)."""
    c = _col(ms).cast("long")
    return c - F.pmod(c, F.lit(size_ms).cast("long"))


def hour_start_of_ms(ms: Column | str) -> Column:
    return F.timestamp_millis(floor_ms(ms, HOUR_MS))


def hour_start(ts: Column | str) -> Column:
    return hour_start_of_ms(epoch_ms(ts))


def format_utc(ts: Column | str, fmt: str = TEXT_TIME) -> Column:
    """Render a timestamp as text; the session zone is pinned to UTC by the jobs."""
    return F.date_format(_col(ts), fmt)
