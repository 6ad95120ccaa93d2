"""Time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column, functions as F

ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z\z"


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def epoch_s(ts: Column) -> Column:
    return F.unix_seconds(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned slot of ``seconds`` that holds ``ts``."""
    ms = seconds * 1000
    return F.timestamp_millis(F.floor(epoch_ms(ts) / F.lit(ms)).cast("long") * F.lit(ms))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(86_400_000)).cast("int"))


def utc_day_folder(ts: Column) -> Column:
    """The UTC date of an instant as ``yyyyMMdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def parse_epoch_ms_or_iso(text: Column) -> Column:
    """Epoch milliseconds from all-digit text or from an ISO-8601 UTC instant
    ending in ``Z``; digits finer than a millisecond are cut off.

    Anything else (empty, null, junk) gives null.
    """
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long")).when(
        text.rlike(ISO_INSTANT), F.unix_millis(text.try_cast("timestamp"))
    )
