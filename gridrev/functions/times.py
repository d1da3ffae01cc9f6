"""Time texts: strict parsing to UTC instants and the fixed output formats.

Bounds arrive as ``2025-09-01T20:00Z``, sometimes with seconds, a fraction or
a ``+01:00`` offset.  Spark's default parser rejects the minute-only form, so
parsing first checks the text against the accepted shapes and then reads it
with Spark's own string-to-timestamp cast; impossible dates and hours give
NULL instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T', hours and minutes, optional seconds with up to six
# fraction digits, then 'Z' or a signed hh:mm offset, and nothing after it, not even a line end.
TIME_TEXT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})\z"

# Output formats: fetch stamps always carry six fraction digits.
FETCH_STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
INSTANT_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ssxxx"
FETCH_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """Parse a time text to a timestamp; other texts and impossible dates give NULL.

    The shape is checked by a regular expression; minute-only texts get
    ``:00`` seconds; Spark's string-to-timestamp cast then reads the instant
    and its offset and rejects impossible dates and times.  Both steps are
    plain expressions inside generated code.
    """
    t = _col(text)
    shaped = t.rlike(TIME_TEXT_REGEX)
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 8))
    )
    return F.when(shaped, with_seconds.try_cast("timestamp"))


def fetch_stamp(ts) -> Column:
    """Format a poll time as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` (session in UTC)."""
    return F.date_format(_col(ts), FETCH_STAMP_PATTERN)


def instant_text(ts) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss+00:00``."""
    return F.date_format(_col(ts), INSTANT_TEXT_PATTERN)


def fetch_text(ts) -> Column:
    """Format a fetch time as ``yyyy-MM-dd HH:mm:ss.ffffff+00:00``."""
    return F.date_format(_col(ts), FETCH_TEXT_PATTERN)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, from whole microseconds (negative when earlier is later)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def on_half_hour(ts) -> Column:
    """True when an instant lies exactly on minute 0 or 30 of a UTC hour."""
    return (F.unix_micros(_col(ts)) % F.lit(1_800_000_000)) == 0
