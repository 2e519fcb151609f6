"""Date and money text rules, as native column expressions.

Rule D (dates): a text that is exactly ``dd.MM.yyyy`` is read day-first, one
that is exactly ``yyyy-MM-dd`` is read year-first. Nothing is trimmed. Any other
shape, the empty text included, gives NULL ("unparsed"); a well-shaped text that
names no real day (``30.02.2024``) is "rejected".

Rule M (money): every apostrophe is deleted and every comma becomes a point, so a
comma is always a decimal mark (``1'200,50`` is 1200.5 but ``1,234`` is 1.234).
An empty result is NULL ("empty"). Otherwise, ignoring surrounding white space,
the text must be a signed or unsigned decimal number with an optional exponent,
else it is "rejected" (``$5``, ``(5)``, ``1,234.56``, a lone space).

Every expression is a built-in Spark function, so typing stays inside whole-stage
code generation. ``strict=True`` raises on the first rejected value; otherwise a
rejected value is NULL and can be listed with the status expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY

# The two accepted date shapes: nothing may come before or after them, not even a
# trailing newline, and a non-ASCII digit is no digit.
DATE_PATTERN = r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})\z"

# A plain decimal number with optional sign and exponent, surrounded by optional
# white space; group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
# Raw texts that are sure to be a number that fits MONEY, which most are: they need no edits to tell.
PLAIN_PATTERN = r"^[+-]?[0-9][0-9']{0,12}(?:[.,][0-9']*)?\z"

OK, NULL, EMPTY, UNPARSED, REJECTED = "ok", "null", "empty", "unparsed", "rejected"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_shaped_date(text: Column | str) -> Column:
    """True when the text has one of the two accepted date shapes."""
    return _col(text).rlike(DATE_PATTERN)


def _named_day(t: Column) -> Column:
    """The date that a well-shaped text names, or NULL; a cast is several times faster than a date format."""
    year_first = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return F.when(F.substring(t, 3, 1) == ".", year_first).otherwise(t).try_cast("date")


def try_parse_date(text: Column | str) -> Column:
    """Rule D without raising: the date, or NULL for other shapes and impossible days."""
    t = _col(text)
    return F.when(well_shaped_date(t), _named_day(t))


def date_status(text: Column | str) -> Column:
    """'ok', 'null', 'unparsed' or 'rejected' for a date text under rule D."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(NULL))
        .when(~well_shaped_date(t), F.lit(UNPARSED))
        .when(_named_day(t).isNull(), F.lit(REJECTED))
        .otherwise(F.lit(OK))
    )


def parse_date(text: Column | str, strict: bool = False, label: str = "date") -> Column:
    """Rule D as a typed column; with ``strict`` an impossible day raises."""
    t = _col(text)
    parsed = try_parse_date(t)
    if not strict:
        return parsed
    rejected = well_shaped_date(t) & parsed.isNull()
    message = F.concat(F.lit(f"rejected {label} text: '"), t, F.lit("'"))
    return F.when(rejected, F.raise_error(message).cast("date")).otherwise(parsed)


def money_text(text: Column | str) -> Column:
    """The money text after deleting apostrophes and turning commas into points."""
    return F.replace(F.replace(_col(text), F.lit("'"), F.lit("")), F.lit(","), F.lit("."))


def try_parse_money(text: Column | str) -> Column:
    """Rule M without raising: the amount as MONEY, or NULL when empty or rejected."""
    t = _col(text)
    edited = money_text(t)
    # Only numbers reach the cast, as it is slow to refuse a text.
    number = F.when(t.rlike(PLAIN_PATTERN), edited).when(edited.rlike(NUMBER_PATTERN), F.regexp_extract(edited, NUMBER_PATTERN, 1))
    return number.try_cast(MONEY)


def money_status(text: Column | str) -> Column:
    """'ok', 'null', 'empty' or 'rejected' for a money text under rule M.

    A number too large for MONEY is rejected as well: it cannot be stored exactly.
    """
    t = _col(text)
    edited = money_text(t)
    return (
        F.when(t.isNull(), F.lit(NULL))
        .when(t.rlike(PLAIN_PATTERN), F.lit(OK))
        .when(edited == "", F.lit(EMPTY))
        .when(try_parse_money(t).isNull(), F.lit(REJECTED))
        .otherwise(F.lit(OK))
    )


def parse_money(text: Column | str, strict: bool = False, label: str = "amount") -> Column:
    """Rule M as a typed column; with ``strict`` a rejected text raises."""
    t = _col(text)
    parsed = try_parse_money(t)
    if not strict:
        return parsed
    rejected = t.isNotNull() & (money_text(t) != "") & parsed.isNull()
    message = F.concat(F.lit(f"rejected {label} text: '"), t, F.lit("'"))
    return F.when(rejected, F.raise_error(message).cast(MONEY)).otherwise(parsed)
