"""Text expressions: Unicode-aware trimming, folding and body-number normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(code) for code in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    Spark's ``trim`` removes only the space character, so the full white-space
    set is passed as the characters to strip.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_whitespace(c: Column | str) -> Column:
    """Remove every Unicode white-space character, inner ones included."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS, "")


def fold_spaces(c: Column | str) -> Column:
    """Lower-case, turn each run of white space into one space and trim."""
    collapsed = F.regexp_replace(F.lower(_col(c)), WHITESPACE_CLASS + "+", " ")
    return F.btrim(collapsed, F.lit(" "))


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return trim_key(c) == F.lit("")


def is_padded(c: Column | str) -> Column:
    """True for non-blank text with leading or trailing white space."""
    trimmed = trim_key(c)
    return (trimmed != F.lit("")) & (trimmed != _col(c))


def keep_ascii_letters(c: Column | str) -> Column:
    """Drop every character that is not an ASCII letter."""
    return F.regexp_replace(_col(c), "[^A-Za-z]", "")


def keep_ascii_digits(c: Column | str) -> Column:
    """Drop every character that is not an ASCII digit."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def normalize_identifier(c: Column | str, letters: int = 3, digits: int = 3) -> Column:
    """Standard body number: first letters upper-cased, '-', first digits zero-padded.

    ``KLG5036_B`` becomes ``KLG-503`` and ``BRT53_A`` becomes ``BRT-053``.
    ``concat_ws`` with an empty separator skips NULL parts, so NULL input
    gives ``'-'`` and empty input gives ``'-000'``.
    """
    head = F.upper(F.substring(keep_ascii_letters(c), 1, letters))
    tail = F.lpad(F.substring(keep_ascii_digits(c), 1, digits), digits, "0")
    return F.concat_ws("", head, F.lit("-"), tail)
