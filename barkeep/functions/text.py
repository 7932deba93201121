"""Text rules shared by the load and the reports, as Spark column expressions.

White space means what Python's ``str.isspace`` accepts: ASCII blanks, the
information separators and the Unicode space characters such as the no-break
space. Java's ``\\s`` alone would miss most of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space, as a Java regex character-class body.
WS = r"\t\n\x0b\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

ID_PATTERN = r"^[+-]?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), f"^[{WS}]+|[{WS}]+$", "")


def fold_name(c) -> Column:
    """Trim, make inner white-space runs one space, lower-case.

    Spelling variants such as ``Lemon``, ``LEMON`` and ``Lemon `` fold to the
    same key; accents are kept.
    """
    inner = F.regexp_replace(strip_ws(c), f"[{WS}]+", " ")
    return F.lower(inner)


def is_blank(c) -> Column:
    """True when the text is null or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(f"^[{WS}]*$")


def has_text(c) -> Column:
    """True when the text is non-null and not the empty string (spaces pass)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def parse_id(c) -> Column:
    """Parse a record id: trimmed, optional sign and ASCII digits, within bigint.

    Anything else (null, ``id12``, ``1.0``, an overflowing number) gives null.
    """
    s = strip_ws(c)
    return F.when(s.rlike(ID_PATTERN), s.try_cast("bigint"))


def parse_timestamp(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a real calendar date and time, else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def split_tags(c) -> Column:
    """Split a comma-separated tag list into distinct trimmed non-empty tags."""
    parts = F.transform(F.split(_col(c), ","), lambda p: strip_ws(p))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
