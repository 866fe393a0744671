"""String cleaning.

Names, aisles and departments are stripped of edge white space the way
Python's ``str.strip()`` does it: every Unicode white space character plus the
four information separators U+001C..U+001F. Spark's ``trim`` only removes the
ASCII space, so the full set is passed to ``btrim`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, in code point order:
# TAB, LF, VT, FF, CR, the separators U+001C..U+001F, SPACE, NEL, NO-BREAK SPACE,
# OGHAM SPACE MARK, EN QUAD .. HAIR SPACE (U+2000..U+200A), LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same 29 characters as a DuckDB string expression, for SQL statements of
# the reports that strip text.
DUCKDB_STRIP_CHARS = "||".join(f"chr({ord(c)})" for c in STRIP_CHARS)


def strip(value: Column) -> Column:
    """Remove edge white space (the Python ``str.strip()`` set); null stays null."""
    return F.btrim(value, F.lit(STRIP_CHARS))


def is_blank_after_strip(value: Column) -> Column:
    """True when the value is null or nothing is left after stripping."""
    return value.isNull() | (strip(value) == F.lit(""))


def null_if_empty(value: Column) -> Column:
    """Map the empty string to null, keep everything else."""
    return F.when(value != F.lit(""), value)


def text_or(value: Column, default: str) -> Column:
    """Python's ``value or default`` for text: null and "" take the default."""
    return F.coalesce(null_if_empty(value), F.lit(default))
