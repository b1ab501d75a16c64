"""Column expressions used by the load. All are built-in Spark expressions."""

from tapline.functions.parse import (
    coerce_bool,
    coerce_double,
    coerce_int,
    int_is_fractional, int_is_too_large,
    parse_iso_timestamp,
    parse_month_first_date,
    service_date,
)
from tapline.functions.text import (
    WHITESPACE,
    fold_spaces,
    is_blank,
    is_padded,
    keep_ascii_digits,
    keep_ascii_letters,
    normalize_identifier,
    strip_whitespace,
    trim_key,
)

__all__ = [
    "WHITESPACE", "coerce_bool", "coerce_double", "coerce_int", "fold_spaces", "int_is_fractional",
    "is_blank", "is_padded", "keep_ascii_digits", "keep_ascii_letters", "normalize_identifier",
    "parse_iso_timestamp", "parse_month_first_date", "service_date", "strip_whitespace", "trim_key",
]
