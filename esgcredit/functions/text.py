"""String helpers with the semantics the feeds need.

Spark's ``trim`` only removes spaces.  Feed values carry tabs, newlines and
other Unicode whitespace, so "trimmed" here means every leading and trailing
whitespace character is removed, as a general-purpose string strip does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: the ASCII controls and separators that count as space, NEXT LINE
# (0x85) and every Unicode separator.
WHITESPACE = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or empty after stripping whitespace."""
    stripped = strip(col)
    return stripped.isNull() | (stripped == F.lit(""))


def non_blank(col: Column | str) -> Column:
    """True when the value has text after stripping whitespace."""
    return ~is_blank(col)


def blank_to_null(col: Column | str) -> Column:
    """Stripped text, or null if that is empty."""
    stripped = strip(col)
    return F.when(stripped != F.lit(""), stripped)


def name_tokens(col: Column | str) -> Column:
    """Distinct lower-case ``[a-z0-9]`` runs of length two or more.

    Non-ASCII letters split words, so 'Høgheim' gives 'h' (dropped) and
    'gheim'.  Returns an empty array for null input.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit("[a-z0-9]+"), 0)
    return F.array_distinct(F.filter(pieces, lambda t: F.length(t) >= 2))
