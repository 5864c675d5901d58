"""Text cleaning expressions shared by every profile.

All helpers build Spark ``Column`` expressions, so they run inside the JVM
and whole-stage code generation; nothing here evaluates rows in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed when a value is "stripped": the characters for which
# Python's str.isspace() is true, i.e. U+0009-000D, 001C-0020, 0085, 00A0,
# 1680, 2000-200A, 2028, 2029, 202F, 205F and 3000.  Spark's own trim only
# removes U+0020, so the set is passed explicitly to btrim.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The placeholder the lenient profile substitutes for an absent field.
UNKNOWN = "Unknown"

# One field of a lenient CSV line, followed by the comma that ends it: runs of
# plain characters or whole quoted sections.  Possessive quantifiers keep the
# match linear on very long lines.
_LENIENT_FIELD = '((?:[^,"]++|"[^"]*+")*+),'


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set above).

    Only values whose first or last character is whitespace go through
    ``btrim``, which allocates in proportion to the value's length; unpadded
    values (nearly all, and some are cast lists of many kilobytes) are
    returned as they are."""
    c = col_of(c)
    spaces = list(WHITESPACE)
    padded = F.substring(c, 1, 1).isin(spaces) | F.right(c, F.lit(1)).isin(spaces)
    return F.when(padded, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True for NULL or the empty string, the typed profile's missing value."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_unknown(c: str | Column) -> Column:
    """True when the value is 'unknown' in any letter case.  The length test
    runs first so long values (cast lists of thousands of names) are never
    lower-cased."""
    c = col_of(c)
    return (F.length(c) == F.lit(7)) & (F.lower(c) == F.lit("unknown"))


def lenient_raw_fields(line: str | Column) -> Column:
    """The fields of one CSV line by the lenient quote rule, before cleaning
    (quotes still in place, unstripped).

    Implementation: close an unbalanced quote, append a terminating comma and
    extract every field with one linear regular expression."""
    line = col_of(line)
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    balanced = F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    return F.regexp_extract_all(F.concat(balanced, F.lit(",")), F.lit(_LENIENT_FIELD), 1)


def clean_field(raw: str | Column) -> Column:
    """A raw lenient field with its quotes removed and whitespace stripped."""
    return strip_ws(F.replace(col_of(raw), F.lit('"'), F.lit("")))


def lenient_split(line: str | Column) -> Column:
    """Split one CSV line into stripped fields with the lenient quote rule.

    Every double quote toggles quoting and is dropped, a comma outside quotes
    ends a field, and an unclosed quote runs to the end of the line.  A line
    with n unquoted commas yields n + 1 fields, so an empty line gives ['']."""
    return F.transform(lenient_raw_fields(line), clean_field)


# The first field of a lenient CSV line: plain characters or quoted sections,
# where a quote left open runs to the end of the line.
_LENIENT_FIRST_FIELD = '^(?:[^,"]++|"[^"]*+(?:"|\\z))*+'


def lenient_first_field(line: str | Column) -> Column:
    """Field 0 of ``lenient_split(line)``, found without splitting the rest of
    the line (export lines can be tens of kilobytes long)."""
    return clean_field(F.regexp_extract(col_of(line), _LENIENT_FIRST_FIELD, 0))


def field_or_unknown(fields: str | Column, index: int, default: str = UNKNOWN) -> Column:
    """Field ``index`` (0-based) of a split line, or ``default`` when the line
    has no such field or it is empty.  ``get`` is bounds-checked, so short rows
    never raise under ANSI mode."""
    value = F.get(col_of(fields), index)
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(default))
