"""Typing raw feed text without ever failing a job.

Vendor feeds carry dates and times as text, sometimes malformed.  Every parser
here first checks the exact textual form with a regular expression (so that
Spark's lenient casts cannot accept something the feed format does not allow)
and then uses ``try_cast`` so impossible dates become null instead of raising
under ANSI mode.  All are plain JVM expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms (anchored at both ends; \z rejects a trailing newline).
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
TIMESTAMP_TEXT_STRICT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
SIGNED_INT_TEXT = r"^\s*([+-]?\d+)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with a space or 'T' and an optional fraction of a
    second (kept to the microsecond); anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp"))


def parse_timestamp_strict(c: Column | str) -> Column:
    """Only 'YYYY-MM-DD HH:MM:SS' (space, no fraction); anything else is null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_STRICT), c.try_cast("timestamp"))


def timestamp_text_is_invalid(c: Column | str) -> Column:
    """True when the text is present but is not a valid timestamp."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def parse_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' as a calendar date; other text or impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_signed_int(c: Column | str) -> Column:
    """An optionally signed whole number surrounded by optional white space,
    as a 32-bit integer; '4.5', 'five' or '' give null."""
    c = _col(c)
    digits = F.regexp_extract(c, SIGNED_INT_TEXT, 1)
    return F.when(c.rlike(SIGNED_INT_TEXT), digits.try_cast("int"))


def money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """A floating-point amount as decimal money, rounded half up; null when
    absent or out of range."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def whole_seconds(c: Column | str) -> Column:
    """Epoch seconds of a timestamp, fractions of a second dropped."""
    return F.unix_seconds(_col(c))
