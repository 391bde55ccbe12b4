"""Reading the feeds' text dates as UTC timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally with a 'T' or space separated time and a 'Z' or numeric offset.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_CLOCK = r"^\d{2}:\d{2}(:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """ISO text to a UTC timestamp; offsets are converted, a bare date is midnight; else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_ISO_TS), t.try_cast("timestamp"))


def parse_date(text: Column | str) -> Column:
    """A 'YYYY-MM-DD' text (optionally followed by a time) to a date; else NULL."""
    t = F.trim(_col(text))
    head = F.substring(t, 1, 10)
    return F.when(t.rlike(_ISO_TS) & head.rlike(_ISO_DATE), head.try_cast("date"))


def parse_date_and_clock(date_text: Column | str, clock_text: Column | str) -> Column:
    """A date text plus an 'HH:MM:SS' text (NULL means midnight) as a UTC timestamp."""
    d = F.trim(_col(date_text))
    clock = F.coalesce(F.trim(_col(clock_text)), F.lit("00:00:00"))
    ok = d.rlike(_ISO_DATE) & clock.rlike(_CLOCK)
    return F.when(ok, F.concat(d, F.lit(" "), clock).try_cast("timestamp"))


def day_prefix(text: Column | str) -> Column:
    """The first ten characters of a date text: the day used by arrival-order dedup."""
    return F.substring(_col(text), 1, 10)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in the UTC session."""
    return F.to_date(_col(ts))
