"""Time helpers: ticks on a fixed grid, epoch arithmetic and instant parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def add_seconds(ts: Column, seconds) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds * MICROS)))


def add_seconds_col(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (seconds * F.lit(MICROS)).cast("long"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def tick_micros(ts: Column, step_s: int = 15) -> Column:
    """Epoch micros of the first grid tick at or after ``ts`` (ticks at multiples of ``step_s``)."""
    step = F.lit(step_s * MICROS)
    m = F.unix_micros(ts)
    return F.ceil(m / step).cast("long") * step


def tick_of(ts: Column, step_s: int = 15) -> Column:
    return F.timestamp_micros(tick_micros(ts, step_s))


def slice_index(ts: Column, width_s: int) -> Column:
    """Index of the ``width_s``-wide time slice holding ``ts`` (slices aligned to the epoch)."""
    return F.floor(F.unix_micros(ts) / F.lit(width_s * MICROS)).cast("long")


_ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"
_PLAIN_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH_MILLIS = r"^[0-9]+\z"
#: The end of year 9999; larger numbers are no instant.
_LAST_MILLIS = 253_402_300_799_999


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset or Z (fraction optional) as an instant, else NULL."""
    return F.when(text.rlike(_ISO_WITH_ZONE), F.try_to_timestamp(text))


def parse_source_time(text: Column) -> Column:
    """A producer timestamp: ISO with offset or Z, ``yyyy-MM-dd HH:mm:ss`` (UTC) or epoch millis; NULL if none of them."""
    millis = text.try_cast("long")
    return (
        F.when(text.rlike(_ISO_WITH_ZONE), F.try_to_timestamp(text))
        .when(text.rlike(_PLAIN_UTC), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(text.rlike(_EPOCH_MILLIS) & (millis <= _LAST_MILLIS), F.timestamp_millis(millis))
    )


def iso_utc_text(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.ffffff+00:00 (six fraction digits, UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
