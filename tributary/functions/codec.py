"""Numbers, instants and bytes as the record formats write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant in UTC: date, 'T', time with seconds, an optional
# fraction, and a closing 'Z'. Offsets other than Z and zoneless times are
# not instants.
UTC_INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

# Text that is a decimal number and nothing else but spaces.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def epoch() -> Column:
    """The instant 1970-01-01T00:00:00Z."""
    return F.timestamp_micros(F.lit(0))


def coerce_int(member: Column) -> Column:
    """Read a JSON member as a whole number the lenient way.

    A JSON integer is taken as it is; a fractional number or numeric text is
    truncated toward zero; true is 1 and false 0; anything else (other text,
    null, an array, an object) and an absent member give 0, as does a number
    beyond 64 bits. Nothing wraps or is rounded.
    """
    # This truncates numbers and reads whole numbers in text; the rest is for other texts.
    number = F.try_variant_get(member, "$", "bigint")
    text = F.try_variant_get(member, "$", "string")
    # Only the digits before the point are cast, as a cast to decimal may round up.
    whole = F.regexp_extract(text, r"\A\s*([+-]?\d*)", 1).try_cast("bigint")
    with_exponent = text.try_cast("decimal(38,18)").try_cast("bigint")
    from_text = F.when(text.rlike(NUMBER_PATTERN), F.when(text.rlike("[eE]"), with_exponent).otherwise(whole))
    return F.coalesce(number, from_text, F.lit(0).cast("bigint"))


def is_utc_instant_text(text: Column) -> Column:
    """True when ``text`` has the shape of a UTC instant ending in ``Z``."""
    return F.coalesce(text.rlike(UTC_INSTANT_PATTERN), F.lit(False))


def parse_utc_instant(text: Column) -> Column:
    """The instant written in ``text``, or null when it is not a valid UTC instant."""
    return F.when(is_utc_instant_text(text), text.try_cast("timestamp"))


def truncate_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits (toward the past, as epoch milliseconds do)."""
    return F.date_trunc("millisecond", ts)


def instant_text(ts: Column) -> Column:
    """Write an instant as ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` in UTC.

    The three millisecond digits are left out when they are all zero, as the
    JVM's ``Instant.toString`` does for whole seconds.
    """
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    seconds = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    millis = F.date_format(utc, "SSS")
    return F.when(ts.isNotNull(),
                  F.concat(seconds, F.when(millis == "000", F.lit("")).otherwise(F.concat(F.lit("."), millis)),
                           F.lit("Z")))


def long_to_bytes(n: Column) -> Column:
    """A 64-bit integer as exactly 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes`."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")


def utc_date(timestamp) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(timestamp, F.current_timezone()))
