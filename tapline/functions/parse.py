"""Parsers for text columns: timestamps, dates, integers, booleans and doubles.

Each parser returns NULL for text it cannot read, so that a caller decides
whether a NULL from non-empty text is an error (all-or-nothing loads) or a
reason to set the line aside (quarantine loads).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapline.functions.text import trim_key

# 'yyyy-MM-dd HH:mm:ss' with a space or 'T' between date and time and an
# optional fraction of a second.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
# Month, day and four-digit year; ASCII digits only.
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Numbers with an optional sign: whole ones, also written with zeros behind the
# point, and those with another digit there.
WHOLE_PATTERN = r"^[+-]?(\d+(\.0*)?|\.0+)\z"
FRACTION_PATTERN = r"^[+-]?\d*\.\d*[1-9]\d*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Parse ISO-like wall-clock text to ``timestamp_ntz``; other text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_month_first_date(c: Column | str) -> Column:
    """Parse ``M/d/yyyy`` (one- or two-digit month and day) to a date; else NULL."""
    text = _col(c)
    return F.when(text.rlike(MONTH_FIRST_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def service_date(c: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    return _col(c).cast("date")


def coerce_int(c: Column | str) -> Column:
    """Whole numbers such as ``' 3500'`` or ``'3500.0'`` to int; others NULL.

    Fractional values also give NULL here; ``int_is_fractional`` tells them
    apart from unreadable text.
    """
    text = trim_key(c)
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("decimal(38,0)").try_cast("int"))


def int_is_fractional(c: Column | str) -> Column:
    """True when the text is a number with a non-zero fraction, such as ``'3.5'``."""
    return F.coalesce(trim_key(c).rlike(FRACTION_PATTERN), F.lit(False))


def int_is_too_large(c: Column | str) -> Column:
    """True when the text is a whole number that an int cannot hold."""
    return F.coalesce(trim_key(c).rlike(WHOLE_PATTERN), F.lit(False)) & coerce_int(c).isNull()


def coerce_bool(c: Column | str, blank: bool | None = True) -> Column:
    """``true/t/1`` and ``false/f/0`` in any case; blank text gives ``blank``."""
    text = F.lower(trim_key(c))
    return (
        F.when(text.isin("true", "t", "1"), F.lit(True))
        .when(text.isin("false", "f", "0"), F.lit(False))
        .when(text == F.lit(""), F.lit(blank))
    )


def coerce_double(c: Column | str) -> Column:
    """Decimal text to double; unreadable text gives NULL."""
    text = trim_key(c)
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
