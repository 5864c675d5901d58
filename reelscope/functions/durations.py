"""Duration measures: one mixed-unit text field turned into minutes and seasons.

Two rules exist because the catalog has historically been reduced in two ways.

typed
    Only text ending exactly in ``min``, ``Season`` or ``Seasons`` (case
    sensitive, untrimmed) carries a value, read from the text before the first
    space.  That token must be an optional sign and digits, optionally followed
    by ``.`` and digits whose fraction is dropped, and must fit in 32 bits.
    Everything else is NULL, so ``90min`` or ``60 MIN`` count for nothing.

lenient
    The text is stripped and lower-cased.  If it contains ``min`` the minutes
    are what remains after removing every ``min``; otherwise if it contains
    ``season`` the seasons are what remains after removing ``seasons`` and
    then ``season``; otherwise both are 0.  The remainder must be an optional
    sign and ASCII digits within 64 bits, else the measure is NULL (a parse
    failure), or with ``on_error="raise"`` the task fails naming the text.
    NULL, blank or ``unknown`` text has no measures at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.text import col_of, strip_ws

_TYPED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
_TYPED_INTEGER_PART = r"^([+-]?[0-9]+)"
_LENIENT_NUMBER = r"^[+-]?[0-9]+\z"


def typed_number(token: str | Column) -> Column:
    """Integer value of ``token`` by the typed rule, or NULL."""
    token = col_of(token)
    integer_part = F.regexp_extract(token, _TYPED_INTEGER_PART, 1)
    return F.when(token.rlike(_TYPED_NUMBER), integer_part.try_cast("int"))


def is_typed_minutes(duration: str | Column) -> Column:
    return col_of(duration).endswith("min")


def is_typed_seasons(duration: str | Column) -> Column:
    d = col_of(duration)
    return d.endswith("Season") | d.endswith("Seasons")


def typed_minutes(duration: str | Column) -> Column:
    d = col_of(duration)
    return F.when(is_typed_minutes(d), typed_number(F.substring_index(d, " ", 1)))


def typed_seasons(duration: str | Column) -> Column:
    d = col_of(duration)
    return F.when(is_typed_seasons(d), typed_number(F.substring_index(d, " ", 1)))


def lenient_number(text: str | Column) -> Column:
    """Signed ASCII integer within 64 bits after stripping, else NULL."""
    t = strip_ws(text)
    return F.when(t.rlike(_LENIENT_NUMBER), t.try_cast("bigint"))


def _lenient_parts(duration: str | Column):
    d = F.lower(strip_ws(duration))
    present = d.isNotNull() & (d != F.lit("")) & (d != F.lit("unknown"))
    has_min = d.contains("min")
    has_season = d.contains("season")
    minutes_text = F.replace(d, F.lit("min"), F.lit(""))
    seasons_text = F.replace(F.replace(d, F.lit("seasons"), F.lit("")), F.lit("season"), F.lit(""))
    return present, has_min, has_season, minutes_text, seasons_text


def _checked(number: Column, text: Column, on_error: str) -> Column:
    """``number``, or for ``on_error="raise"`` a task failure naming the text
    when it could not be read."""
    if on_error == "null":
        return number
    if on_error != "raise":
        raise ValueError("on_error must be 'null' or 'raise'")
    message = F.concat(F.lit("unreadable duration: "), text)
    return F.when(number.isNull(), F.raise_error(message).cast("bigint")).otherwise(number)


def lenient_minutes(duration: str | Column, on_error: str = "null") -> Column:
    present, has_min, _, minutes_text, _ = _lenient_parts(duration)
    number = _checked(lenient_number(minutes_text), col_of(duration), on_error)
    return (
        F.when(~present, F.lit(None).cast("bigint"))
        .when(has_min, number)
        .otherwise(F.lit(0).cast("bigint"))
    )


def lenient_seasons(duration: str | Column, on_error: str = "null") -> Column:
    present, has_min, has_season, _, seasons_text = _lenient_parts(duration)
    number = _checked(lenient_number(seasons_text), col_of(duration), on_error)
    return (
        F.when(~present, F.lit(None).cast("bigint"))
        .when(has_min, F.lit(0).cast("bigint"))
        .when(has_season, number)
        .otherwise(F.lit(0).cast("bigint"))
    )


def lenient_parse_failure(duration: str | Column) -> Column:
    """True when the text is present but its number cannot be read by the
    lenient rule (it would make the measure NULL)."""
    present, has_min, has_season, minutes_text, seasons_text = _lenient_parts(duration)
    failed = F.when(has_min, lenient_number(minutes_text).isNull()).when(
        has_season, lenient_number(seasons_text).isNull()
    )
    return present & F.coalesce(failed, F.lit(False))
