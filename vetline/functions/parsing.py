"""Parsers that turn landed text into numbers, decimals and timestamps.

Every function maps a string ``Column`` to a ``Column`` and stays inside Spark's
built-in expressions, so it runs in whole-stage codegen and behaves the same
whatever the session's ANSI setting (only ``try_*`` forms are used).

One parser serves validation, typing, freshness and daily volume, so a value that
passes a validity rule is exactly a value that curation can type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space allowed around a value: space, tab, LF, CR, FF, VT (Java regex \s).
# Spark's casts trim these themselves, so the shapes below admit them at both ends.
SPACE_CHARS = " \t\n\r\f\u000b"
# An underscore with a digit on each side, as in 1_000.
DIGIT_UNDERSCORE = r"(?<=\d)_(?=\d)"
# Optional sign, digits with optional fraction or a bare fraction, optional exponent.
DECIMAL_SHAPE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A decimal as above, or infinity spelled inf or infinity in any case.
NUMBER_SHAPE = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"
# yyyy-m-d or yyyy/m/d (one separator throughout), then optionally ' ' or 'T' and
# hh:mm with optional :ss and a fraction of a second.
DATE_SHAPE = (
    r"^\s*\d{4}(-\d{1,2}-\d{1,2}|/\d{1,2}/\d{1,2})"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\s*$"
)


def trim_space(c: Column) -> Column:
    """Remove white space at both ends (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(SPACE_CHARS))


def number_text(c: Column) -> Column:
    """The text with underscores between digits removed (the regex only runs on '_')."""
    return F.when(c.contains("_"), F.regexp_replace(c, DIGIT_UNDERSCORE, "")).otherwise(c)


def strip_dollars(c: Column) -> Column:
    """Remove every '$' at the start and at the end."""
    return F.btrim(c, F.lit("$"))


# Characters a finite decimal may consist of, white space included.
DECIMAL_CHARS = "0123456789+-.eE" + SPACE_CHARS
# Spellings of infinity (any case, white space around), as Spark's double cast reads them.
INFINITIES = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def is_number_text(t: Column) -> Column:
    """True when ``t`` is a decimal (sign, digits, fraction, exponent) or an infinity.

    Equivalent to matching ``NUMBER_SHAPE`` for values that Spark's double cast
    accepts: once only sign, digit, point, exponent and space characters remain,
    the cast admits exactly the decimal grammar (no suffixes, hex or NaN). A
    character translation is several times cheaper than the regex.
    """
    only_decimal_chars = F.translate(t, DECIMAL_CHARS, "") == F.lit("")
    return only_decimal_chars | F.lower(trim_space(t)).isin(*INFINITIES)


def is_positive_number(c: Column) -> Column:
    """Valid positive number: a number above zero; NaN, zero, negatives, other text fail.

    Never NULL: a NULL input gives false.
    """
    t = number_text(c)
    return F.coalesce((t.try_cast("double") > F.lit(0.0)) & is_number_text(t), F.lit(False))


def is_positive_price(c: Column) -> Column:
    """As :func:`is_positive_number` after dropping '$' signs at both ends."""
    return is_positive_number(strip_dollars(c))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Number text rounded half-up to ``scale`` places; NULL if not a number or too wide.

    Infinity and NaN give NULL. Zero and negatives keep their value.
    """
    t = number_text(c)
    wide = F.when(t.rlike(DECIMAL_SHAPE), t.try_cast(f"decimal(38,{scale})"))
    return wide.try_cast(f"decimal({precision},{scale})")


def to_int(c: Column) -> Column:
    """Number text rounded half-up to an int; NULL if not a number or out of range."""
    t = number_text(c)
    wide = F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("decimal(38,0)"))
    return wide.try_cast("int")


def to_timestamp_ntz(c: Column) -> Column:
    """The timestamp a valid date names, else NULL.

    Valid: 4-digit year, 1-2 digit month and day joined by '-' (or all by '/'), a real
    calendar day, optionally ' ' or 'T' and hh:mm[:ss[.fraction]], with white space
    around. A date alone is midnight; fractions beyond microseconds are cut. The shape
    regex admits only these forms; Spark's own cast then checks the calendar (Feb 30
    gives NULL) and trims the white space.
    """
    dashed = F.when(c.contains("/"), F.translate(c, "/", "-")).otherwise(c)
    return F.when(c.rlike(DATE_SHAPE), dashed.try_cast("timestamp_ntz"))


def is_valid_date(c: Column) -> Column:
    """True when the text names a real date (with optional time); never NULL."""
    return to_timestamp_ntz(c).isNotNull()


def to_date(c: Column) -> Column:
    """The calendar date a valid date text names, else NULL."""
    return to_timestamp_ntz(c).cast("date")


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal from a naive ``datetime``, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second from a timestamp without a zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts).cast("decimal(8,6)")
    )


def day_start(d: Column) -> Column:
    """Midnight of a date, as a timestamp without a zone."""
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
