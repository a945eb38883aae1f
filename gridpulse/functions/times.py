"""Time parsing. The session time zone is UTC, so zone-less text reads as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: yyyy-MM-dd, T or space, HH:mm[:ss[.fraction]], optional Z or +hh:mm.
_ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# The looser form the Spark detectors accept: it must only begin with yyyy-MM-dd.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def iso_instant(text: Column) -> Column:
    """Strict ISO-8601 date-time text to a timestamp, else null."""
    return F.when(text.rlike(_ISO_DATE_TIME), F.try_to_timestamp(text))


def iso_prefixed_instant(text: Column) -> Column:
    """Spark's own date-time cast, for text beginning ``yyyy-MM-dd``; else null."""
    return F.when(text.rlike(_DATE_PREFIX), F.try_to_timestamp(text))


def pattern_instant(text: Column, pattern: str) -> Column:
    """Text in exactly the given layout (strict calendar) to a timestamp, else null."""
    return F.try_to_timestamp(text, F.lit(pattern))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def iso_millis_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def iso_offset_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` (UTC), without a fraction of zero."""
    fraction = F.when(F.unix_micros(ts) % 1_000_000 != 0, F.date_format(ts, ".SSSSSS")).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))
